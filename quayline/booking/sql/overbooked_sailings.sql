-- Per cruise and ship, the legs booked beyond seats or tonnage.
WITH excess AS (
    SELECT cruiseid, shipid, true AS cabin, count(*) > seats AS with_holds, count(paymentdate) > seats AS paid_alone
    FROM ticket
    JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
    JOIN (SELECT shipid, unnest(cabins, recursive := true) FROM ship) USING (shipid, cabinid)
    GROUP BY cruiseid, shipid, cabinid, numberincruise, seats
    UNION ALL
    SELECT cruiseid, shipid, false, sum(weight) > tonnage,
           coalesce(sum(weight) FILTER (paymentdate IS NOT NULL), 0) > tonnage
    FROM (SELECT shipid, fromport, toport, paymentdate, unnest(cargolines, recursive := true) FROM shipmanifest)
    JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
    JOIN ship USING (shipid)
    GROUP BY cruiseid, shipid, numberincruise, tonnage
)
SELECT cruiseid, shipid,
       count(*) FILTER (cabin AND with_holds) AS cabin_legs_over,
       count(*) FILTER (cabin AND paid_alone) AS paid_cabin_legs_over,
       count(*) FILTER (NOT cabin AND with_holds) AS cargo_legs_over,
       count(*) FILTER (NOT cabin AND paid_alone) AS paid_cargo_legs_over
FROM excess
WHERE with_holds OR paid_alone
GROUP BY ALL
