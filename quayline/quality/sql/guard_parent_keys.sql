WITH cabin AS (SELECT shipid, unnest(cabins, recursive := true) FROM ship),
line AS (SELECT manifestid, unnest(cargolines, recursive := true) FROM shipmanifest),
act AS (SELECT * FROM ship WHERE actid IS NOT NULL),
parent(relation, row_key) AS (
    SELECT 'country', countrycode::VARCHAR FROM seaport
    UNION SELECT 'port', portid FROM seaport
    UNION SELECT 'cruise', cruiseid FROM cruise
    UNION SELECT 'portincruise', numberincruise FROM portincruise
    UNION SELECT 'captain', captainid FROM captain
    UNION SELECT 'cargotype', typeid FROM cargo
    UNION SELECT 'cargo', cargoid FROM cargo
    UNION SELECT 'shipmanifest', manifestid FROM shipmanifest
    UNION SELECT 'client', clientid FROM shipclient
    UNION SELECT 'ship', shipid FROM ship
    UNION SELECT 'cabintype', typeid FROM cabin
    UNION SELECT 'cabin', shipid || ':' || cabinid FROM cabin
    UNION SELECT 'decommissionreason', reasonid FROM ship WHERE reasonid IS NOT NULL
),
reference(relation, row_key, child) AS (
    SELECT 'country', countrycode::VARCHAR, 'port' FROM seaport
    UNION ALL SELECT 'port', portid, 'portincruise' FROM portincruise
    UNION ALL SELECT 'cruise', cruiseid, 'portincruise' FROM portincruise
    UNION ALL SELECT 'cruise', cruiseid, 'shipincruise' FROM shipincruise
    UNION ALL SELECT 'portincruise', unnest(list_distinct([fromport, toport])), 'ticket' FROM ticket
    UNION ALL SELECT 'portincruise', unnest(list_distinct([fromport, toport])), 'shipmanifest' FROM shipmanifest
    UNION ALL SELECT 'captain', captainid, 'shipincruise' FROM shipincruise
    UNION ALL SELECT 'cargotype', typeid, 'cargo' FROM cargo
    UNION ALL SELECT 'cargotype', typeid, 'ship' FROM ship
    UNION ALL SELECT 'cargo', cargoid, 'shipmanifestrow' FROM line
    UNION ALL SELECT 'shipmanifest', manifestid, 'shipmanifestrow' FROM line
    UNION ALL SELECT 'client', clientid, 'ticket' FROM ticket
    UNION ALL SELECT 'client', clientid, 'shipmanifest' FROM shipmanifest
    UNION ALL SELECT 'ship', shipid, 'shipincruise' FROM shipincruise
    UNION ALL SELECT 'ship', shipid, 'shipmanifest' FROM shipmanifest
    UNION ALL SELECT 'ship', shipid, 'cabin' FROM cabin
    UNION ALL SELECT 'ship', shipid, 'actofdecommission' FROM act
    UNION ALL SELECT 'cabintype', typeid, 'cabin' FROM cabin
    UNION ALL SELECT 'cabin', shipid || ':' || cabinid, 'ticket' FROM ticket
    UNION ALL SELECT 'decommissionreason', reasonid, 'actofdecommission' FROM act
)
SELECT relation, row_key, count(child) AS children,
    coalesce(string_agg(DISTINCT child, ',' ORDER BY child), '') AS blocked_by, count(child) = 0 AS safe
FROM parent LEFT JOIN reference USING (relation, row_key)
GROUP BY relation, row_key
