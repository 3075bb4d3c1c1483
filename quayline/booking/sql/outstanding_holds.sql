-- The holds on cruises after the report date, with their full price and their last protected day.
WITH fees AS (
    SELECT numberincruise, unloadcost FROM portincruise JOIN seaport USING (portid)
), holds AS (
    SELECT 'ticket' AS kind, ticketid AS booking_id, clientid, fromport, toport, fare AS per_leg, 0 AS handling
    FROM ticket LEFT JOIN (SELECT shipid, unnest(cabins, recursive := true) FROM ship) USING (shipid, cabinid)
    WHERE paymentdate IS NULL
    UNION ALL
    SELECT 'manifest', manifestid, clientid, fromport, toport,
           transpcost * coalesce(list_sum([line.weight FOR line IN cargolines]), 0),
           (a.unloadcost + b.unloadcost) * (1 + costcoef * 0.01)
    FROM shipmanifest LEFT JOIN ship USING (shipid)
    LEFT JOIN fees a ON a.numberincruise = fromport LEFT JOIN fees b ON b.numberincruise = toport
    WHERE paymentdate IS NULL
)
SELECT kind, booking_id, clientid, depdate - 7 AS protected_until,
       round(per_leg * (SELECT count(*) FROM portincruise p
                        WHERE p.numberincruise >= fromport AND p.numberincruise < toport)
             + handling, 2)::DECIMAL(18,2) AS list_price
FROM holds JOIN portincruise ON numberincruise = fromport JOIN cruise USING (cruiseid)
WHERE depdate > DATE '2024-06-30'
