-- Stored bookings that cannot be sailed as booked.
WITH booked AS (
    SELECT b.*, cruiseid
    FROM (SELECT 'ticket' AS kind, ticketid AS booking_id, shipid, fromport, toport FROM ticket
          UNION ALL
          SELECT 'manifest', manifestid, shipid, fromport, toport FROM shipmanifest) b
    JOIN portincruise ON numberincruise = fromport
    WHERE toport IN (SELECT numberincruise FROM portincruise)
)
SELECT kind, booking_id, 'NO_LEGS' AS problem, cruiseid FROM booked WHERE toport <= fromport
UNION
SELECT kind, booking_id, 'OTHER_CRUISE', booked.cruiseid
FROM booked JOIN portincruise p ON numberincruise BETWEEN fromport AND toport
WHERE fromport < toport AND p.cruiseid != booked.cruiseid
UNION
SELECT kind, booking_id, 'SHIP_NOT_ASSIGNED', cruiseid FROM booked ANTI JOIN shipincruise USING (cruiseid, shipid)
UNION
SELECT kind, booking_id, 'SHIP_RETIRED', cruiseid
FROM booked JOIN ship USING (shipid) JOIN cruise USING (cruiseid)
WHERE decommissiondate < depdate
