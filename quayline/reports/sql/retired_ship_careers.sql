-- Age, cruises and paid revenue of written-off ships, by reason and kind.
WITH careers AS (
    SELECT reasonname, shiptype, decommissiondate - made AS age,
           (SELECT count(*) FROM shipincruise a WHERE a.shipid = s.shipid) AS sailed,
           (SELECT coalesce(sum(ticketcost), 0) FROM ticket t WHERE t.shipid = s.shipid AND paymentdate IS NOT NULL)
           + (SELECT coalesce(sum(totalcost), 0) FROM shipmanifest m
              WHERE m.shipid = s.shipid AND paymentdate IS NOT NULL) AS earned
    FROM ship s
    WHERE decommissiondate IS NOT NULL
)
SELECT reasonname, shiptype, count(*) AS ships, avg(age) AS mean_age_days,
       sum(sailed)::BIGINT AS assignments, sum(earned)::DECIMAL(18,2) AS revenue
FROM careers
GROUP BY ALL
