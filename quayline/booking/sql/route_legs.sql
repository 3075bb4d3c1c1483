-- Every stored booking with each leg that it covers.
SELECT kind, booking_id, numberincruise AS leg,
       (row_number() OVER (PARTITION BY kind, booking_id ORDER BY numberincruise))::INTEGER AS leg_no,
       cruiseid, portid
FROM (SELECT 'ticket' AS kind, ticketid AS booking_id, fromport, toport FROM ticket
      UNION ALL
      SELECT 'manifest', manifestid, fromport, toport FROM shipmanifest)
JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
