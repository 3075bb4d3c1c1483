-- Holds with legs on which the paid bookings leave no room for them.
WITH loads AS (
    SELECT *, list_sum([line.weight FOR line IN cargolines]) AS weight FROM shipmanifest WHERE len(cargolines) > 0
), lost AS (
    SELECT 'ticket' AS kind, ticketid AS booking_id, clientid, numberincruise AS leg
    FROM ticket h
    JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
    JOIN (SELECT shipid, unnest(cabins, recursive := true) FROM ship) USING (shipid, cabinid)
    WHERE paymentdate IS NULL AND seats <= (
        SELECT count(*) FROM ticket p
        WHERE p.paymentdate IS NOT NULL AND p.shipid = h.shipid AND p.cabinid = h.cabinid
          AND numberincruise >= p.fromport AND numberincruise < p.toport)
    UNION ALL
    SELECT 'manifest', manifestid, clientid, numberincruise
    FROM loads h
    JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
    JOIN ship USING (shipid)
    WHERE paymentdate IS NULL AND tonnage < weight + (
        SELECT coalesce(sum(p.weight), 0) FROM loads p
        WHERE p.paymentdate IS NOT NULL AND p.shipid = h.shipid
          AND numberincruise >= p.fromport AND numberincruise < p.toport)
)
SELECT kind, booking_id, clientid, count(*) AS lost_legs, min(leg) AS first_lost_leg FROM lost GROUP BY ALL
