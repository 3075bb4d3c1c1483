-- Takings of every ship with each booking counted.
WITH counted AS (
    SELECT shipid, totalcost AS price, paymentdate FROM shipmanifest
    UNION ALL
    SELECT shipid, ticketcost, paymentdate FROM ticket ANTI JOIN shipmanifest USING (shipid)
)
SELECT shipid, count(price) AS bookings,
       coalesce(sum(price), 0)::DECIMAL(18,2) AS revenue,
       coalesce(sum(price) FILTER (paymentdate IS NOT NULL), 0)::DECIMAL(18,2) AS paid_revenue,
       coalesce(sum(price) - sum(DISTINCT price), 0)::DECIMAL(18,2) AS understated_by
FROM ship LEFT JOIN counted USING (shipid)
GROUP BY shipid
