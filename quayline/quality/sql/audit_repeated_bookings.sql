-- Bookings that equal an earlier one in everything but their id.
SELECT 'ticket' AS kind, ticketid AS booking_id,
       min(ticketid) OVER (
           PARTITION BY shipid, clientid, fromport, toport, ticketcost, paymentdate, cabinid) AS original_id,
       clientid
FROM ticket
QUALIFY ticketid != original_id
UNION ALL
SELECT 'manifest', manifestid,
       min(manifestid) OVER (
           PARTITION BY shipid, clientid, fromport, toport, totalcost, paymentdate, cargolines) AS original_id,
       clientid
FROM shipmanifest
QUALIFY manifestid != original_id
