-- The stored bookings that share a leg with a request and count against it.
WITH stored AS (
    SELECT 'ticket' AS kind, ticketid AS booking_id, shipid, cabinid, fromport, toport, paymentdate FROM ticket
    UNION ALL
    SELECT 'manifest', manifestid, shipid, NULL, fromport, toport, paymentdate FROM shipmanifest
), asked AS (
    SELECT r.*, depdate, leg.numberincruise AS leg
    FROM booking_request r
    JOIN portincruise leg ON leg.numberincruise >= fromport AND leg.numberincruise < toport
    LEFT JOIN (portincruise JOIN cruise USING (cruiseid)) origin ON origin.numberincruise = fromport
)
SELECT DISTINCT request_seq, booking_id, b.kind, b.paymentdate IS NULL AS is_hold
FROM asked r JOIN stored b ON b.kind = r.kind AND b.shipid = r.shipid AND leg >= b.fromport AND leg < b.toport
WHERE (b.kind = 'manifest' OR b.cabinid = r.cabinid) AND (b.paymentdate IS NOT NULL OR r.paymentdate + 7 <= depdate)
