-- Paid passengers and tonnes going aboard and ashore per port and month of departure.
WITH paid AS (
    SELECT fromport, toport, 1 AS seats, 0 AS tonnes FROM ticket WHERE paymentdate IS NOT NULL
    UNION ALL
    SELECT fromport, toport, 0, list_sum([line.weight FOR line IN cargolines])
    FROM shipmanifest WHERE paymentdate IS NOT NULL
), ends AS (
    SELECT fromport AS numberincruise, true AS aboard, seats, tonnes FROM paid
    UNION ALL
    SELECT toport, false, seats, tonnes FROM paid
)
SELECT portid, date_trunc('month', depdate)::DATE AS month_start,
       coalesce(sum(seats) FILTER (aboard), 0)::BIGINT AS embarked,
       coalesce(sum(seats) FILTER (NOT aboard), 0)::BIGINT AS disembarked,
       coalesce(sum(tonnes) FILTER (aboard), 0)::DECIMAL(18,3) AS loaded,
       coalesce(sum(tonnes) FILTER (NOT aboard), 0)::DECIMAL(18,3) AS unloaded
FROM ends JOIN portincruise USING (numberincruise) JOIN seaport USING (portid) JOIN cruise USING (cruiseid)
GROUP BY ALL
