-- Seats and tonnage sold for each ship on each cruise, over the cruise's own legs.
WITH legs AS (
    SELECT cruiseid, numberincruise AS leg FROM portincruise
    QUALIFY numberincruise < max(numberincruise) OVER (PARTITION BY cruiseid)
), paid AS (
    SELECT shipid, fromport, toport, 1 AS seats, 0 AS weight FROM ticket WHERE paymentdate IS NOT NULL
    UNION ALL
    SELECT shipid, fromport, toport, 0, list_sum([line.weight FOR line IN cargolines])
    FROM shipmanifest WHERE paymentdate IS NOT NULL
), sold AS (
    SELECT cruiseid, a.shipid, count(DISTINCT leg) AS legs, coalesce(sum(seats), 0)::BIGINT AS seat_legs,
           coalesce(sum(weight), 0)::DECIMAL(18,3) AS tonne_legs
    FROM shipincruise a JOIN legs USING (cruiseid)
    LEFT JOIN paid ON paid.shipid = a.shipid AND leg >= fromport AND leg < toport
    GROUP BY ALL
)
SELECT sold.*,
       CASE WHEN berths > 0 THEN seat_legs / (legs * berths) END AS seat_factor,
       CASE WHEN tonnage > 0 THEN tonne_legs / (legs * tonnage) END AS cargo_factor
FROM sold JOIN (SELECT shipid, tonnage, list_sum([cabin.seats FOR cabin IN cabins]) AS berths FROM ship) USING (shipid)
