-- Each request once, with the checks that it fails.
SELECT request_seq, deliveries,
       CASE WHEN kind NOT IN ('ticket', 'manifest') THEN 'KIND' ELSE concat_ws(',',
           CASE WHEN clientid IS NULL OR fromport IS NULL OR toport IS NULL OR r.shipid IS NULL
                     OR (kind = 'ticket' AND (ticketid IS NULL OR cabinid IS NULL))
                     OR (kind = 'manifest' AND (cargolines IS NULL
                                                OR true IN [line.weight IS NULL FOR line IN cargolines]))
                THEN 'MISSING' END,
           CASE WHEN clientid IS NOT NULL AND clientid NOT IN (SELECT clientid FROM shipclient) THEN 'CLIENT' END,
           CASE WHEN (fromport IS NOT NULL AND fromport NOT IN (SELECT numberincruise FROM portincruise))
                     OR (toport IS NOT NULL AND toport NOT IN (SELECT numberincruise FROM portincruise))
                THEN 'CALL' END,
           CASE WHEN toport <= fromport THEN 'ROUTE' END,
           CASE WHEN r.shipid IS NOT NULL AND s.shipid IS NULL THEN 'SHIP' END,
           CASE WHEN kind = 'ticket' AND NOT list_contains([cabin.cabinid FOR cabin IN cabins], cabinid)
                THEN 'CABIN' END,
           CASE WHEN kind = 'manifest' AND s.shipid IS NOT NULL AND transpcost IS NULL THEN 'NO_RATE' END)
       END AS failed
FROM (SELECT *, count(*) AS deliveries FROM booking_request GROUP BY ALL) r
LEFT JOIN ship s ON s.shipid = r.shipid
