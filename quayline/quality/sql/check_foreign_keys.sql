-- Stored references to rows that do not exist.
WITH pointing AS (
    SELECT 'portincruise' AS tablename, numberincruise::VARCHAR AS row_key,
           unnest(['cruiseid', 'portid']) AS column_name, unnest([cruiseid, portid]) AS id
    FROM portincruise
    UNION
    SELECT 'shipincruise', cruiseid || ':' || shipid,
           unnest(['cruiseid', 'shipid', 'captainid']), unnest([cruiseid, shipid, captainid])
    FROM shipincruise
    UNION
    SELECT 'ticket', ticketid::VARCHAR, unnest(['clientid', 'fromport', 'toport']), unnest([clientid, fromport, toport])
    FROM ticket
    UNION
    SELECT 'shipmanifest', manifestid::VARCHAR,
           unnest(['shipid', 'clientid', 'fromport', 'toport']), unnest([shipid, clientid, fromport, toport])
    FROM shipmanifest
    UNION
    SELECT 'shipmanifest', manifestid::VARCHAR, 'cargoid', unnest(cargolines).cargoid FROM shipmanifest
    UNION
    SELECT 'ship', shipid::VARCHAR, 'typeid', typeid FROM ship WHERE typeid IS NOT NULL
), existing AS (
    SELECT 'cruiseid' AS column_name, cruiseid AS id FROM cruise
    UNION SELECT 'portid', portid FROM seaport
    UNION SELECT 'shipid', shipid FROM ship
    UNION SELECT 'captainid', captainid FROM captain
    UNION SELECT 'clientid', clientid FROM shipclient
    UNION SELECT unnest(['cargoid', 'typeid']), unnest([cargoid, typeid]) FROM cargo
    UNION SELECT unnest(['fromport', 'toport']), numberincruise FROM portincruise
)
SELECT tablename, column_name, row_key, id AS missing_id FROM pointing ANTI JOIN existing USING (column_name, id)
UNION ALL
SELECT 'ticket', 'cabinid', ticketid::VARCHAR, cabinid
FROM ticket ANTI JOIN (SELECT shipid, unnest(cabins, recursive := true) FROM ship) USING (shipid, cabinid)
