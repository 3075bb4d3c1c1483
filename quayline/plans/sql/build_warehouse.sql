SELECT 'seaport' AS tablename, count(*) AS row_count FROM seaport
UNION ALL SELECT 'cruise', count(*) FROM cruise
UNION ALL SELECT 'portincruise', count(*) FROM portincruise
UNION ALL SELECT 'captain', count(*) FROM captain
UNION ALL SELECT 'ship', count(*) FROM ship
UNION ALL SELECT 'shipincruise', count(*) FROM shipincruise
UNION ALL SELECT 'shipclient', count(*) FROM shipclient
UNION ALL SELECT 'cargo', count(*) FROM cargo
UNION ALL SELECT 'ticket', count(*) FROM ticket
UNION ALL SELECT 'shipmanifest', count(*) FROM shipmanifest
