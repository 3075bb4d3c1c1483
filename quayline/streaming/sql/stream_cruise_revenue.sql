-- Paid revenue of the recent cruises that have any.
SELECT cruiseid, sum(passengers)::DECIMAL(18,2) AS passenger_revenue, sum(freight)::DECIMAL(18,2) AS cargo_revenue,
       sum(passengers + freight)::DECIMAL(18,2) AS total_revenue
FROM (SELECT fromport, paymentdate, ticketcost AS passengers, 0 AS freight FROM ticket
      UNION ALL
      SELECT fromport, paymentdate, 0, totalcost FROM shipmanifest)
JOIN portincruise ON numberincruise = fromport JOIN cruise USING (cruiseid)
WHERE paymentdate IS NOT NULL AND depdate > DATE '2023-06-30'
GROUP BY cruiseid
