-- Ports covered and money spent per paying client, ranked by spending.
WITH trips AS (
    SELECT clientid, fromport, toport, ticketcost AS price, paymentdate FROM ticket
    UNION ALL
    SELECT clientid, fromport, toport, totalcost, paymentdate FROM shipmanifest
)
SELECT clientid, count(*) AS bookings, sum(toport - fromport + 1)::BIGINT AS ports,
       sum(price)::DECIMAL(18,2) AS spent, max(paymentdate) AS last_payment,
       rank() OVER (ORDER BY sum(price) DESC) AS spend_rank
FROM trips JOIN shipclient USING (clientid) JOIN portincruise ON numberincruise = fromport
WHERE paymentdate IS NOT NULL
GROUP BY clientid
