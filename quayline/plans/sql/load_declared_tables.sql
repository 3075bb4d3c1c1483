-- The number of rows in each of the 17 normalized relations.
SELECT 'port' AS relation, count(*) AS row_count FROM seaport
UNION ALL SELECT 'country', count(DISTINCT countrycode) FROM seaport
UNION ALL SELECT 'cruise', count(*) FROM cruise
UNION ALL SELECT 'portincruise', count(*) FROM portincruise
UNION ALL SELECT 'captain', count(*) FROM captain
UNION ALL SELECT 'client', count(*) FROM shipclient
UNION ALL SELECT 'cargo', count(*) FROM cargo
UNION ALL SELECT 'cargotype', count(DISTINCT typeid) FROM cargo
UNION ALL SELECT 'ship', count(*) FROM ship
UNION ALL SELECT 'actofdecommission', count(actid) FROM ship
UNION ALL SELECT 'decommissionreason', count(DISTINCT reasonid) FROM ship
UNION ALL SELECT 'cabin', count(*) FROM (SELECT unnest(cabins) FROM ship)
UNION ALL SELECT 'cabintype', count(DISTINCT cabin.typeid) FROM (SELECT unnest(cabins) AS cabin FROM ship)
UNION ALL SELECT 'shipincruise', count(*) FROM shipincruise
UNION ALL SELECT 'ticket', count(*) FROM ticket
UNION ALL SELECT 'shipmanifest', count(*) FROM shipmanifest
UNION ALL SELECT 'shipmanifestrow', count(*) FROM (SELECT unnest(cargolines) FROM shipmanifest)
