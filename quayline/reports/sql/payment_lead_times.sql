-- Bookings by how long before departure they were paid, with the lower median of that lead.
WITH leads AS (
    SELECT kind, year(depdate)::INTEGER AS year, price, depdate - paymentdate AS ahead
    FROM (SELECT 'ticket' AS kind, fromport, ticketcost AS price, paymentdate FROM ticket
          UNION ALL
          SELECT 'manifest', fromport, totalcost, paymentdate FROM shipmanifest)
    JOIN portincruise ON numberincruise = fromport JOIN cruise USING (cruiseid)
)
SELECT kind, year,
       CASE WHEN ahead >= 7 THEN 'early' WHEN ahead >= 0 THEN 'last_week'
            WHEN ahead < 0 THEN 'after_departure' ELSE 'unpaid' END AS band,
       count(*) AS bookings, sum(price)::DECIMAL(18,2) AS amount,
       list(ahead ORDER BY ahead)[(count(*) + 1) // 2]::INTEGER AS median_lead
FROM leads
GROUP BY 1, 2, 3
