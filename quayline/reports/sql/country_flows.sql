-- Paid traffic between countries, with subtotals per origin and a total.
WITH paid AS (
    SELECT fromport, toport, true AS seat, ticketcost AS price, 0 AS tonnes FROM ticket WHERE paymentdate IS NOT NULL
    UNION ALL
    SELECT fromport, toport, false, totalcost, list_sum([line.weight FOR line IN cargolines])
    FROM shipmanifest WHERE paymentdate IS NOT NULL
), calls AS (
    SELECT numberincruise, countrycode FROM portincruise JOIN seaport USING (portid)
)
SELECT CASE WHEN a.countrycode IS NULL THEN 'all' WHEN b.countrycode IS NULL THEN 'origin' ELSE 'pair' END AS level,
       a.countrycode AS origin, b.countrycode AS destination,
       count(*) FILTER (seat) AS passengers, count(*) FILTER (NOT seat) AS manifests,
       coalesce(sum(tonnes), 0)::DECIMAL(18,3) AS weight, sum(price)::DECIMAL(18,2) AS revenue
FROM paid JOIN calls a ON a.numberincruise = fromport JOIN calls b ON b.numberincruise = toport
GROUP BY ROLLUP (a.countrycode, b.countrycode)
HAVING count(*) > 0
