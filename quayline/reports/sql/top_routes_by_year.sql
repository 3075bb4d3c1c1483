-- The ten best-earning port pairs per kind of booking and year of departure, ties kept.
SELECT kind, year(depdate)::INTEGER AS year, a.portid AS origin_portid, b.portid AS destination_portid,
       count(*) AS bookings, sum(price)::DECIMAL(18,2) AS revenue,
       (rank() OVER (PARTITION BY kind, year(depdate)::INTEGER ORDER BY sum(price) DESC))::INTEGER AS revenue_rank
FROM (SELECT 'ticket' AS kind, fromport, toport, ticketcost AS price, paymentdate FROM ticket
      UNION ALL
      SELECT 'manifest', fromport, toport, totalcost, paymentdate FROM shipmanifest)
JOIN portincruise a ON a.numberincruise = fromport
JOIN portincruise b ON b.numberincruise = toport
JOIN cruise ON cruise.cruiseid = a.cruiseid
WHERE paymentdate IS NOT NULL
  AND a.portid IN (SELECT portid FROM seaport) AND b.portid IN (SELECT portid FROM seaport)
GROUP BY 1, 2, 3, 4
QUALIFY revenue_rank <= 10
