-- Stored rows that share a value which should be unique.
SELECT * FROM (
    SELECT 'seaport' AS tablename, 'portname' AS rule, portid::VARCHAR AS row_key,
           count(*) OVER (PARTITION BY portname) AS group_size
    FROM seaport
    UNION ALL
    SELECT 'seaport', 'position', portid::VARCHAR, count(*) OVER (PARTITION BY latitude, longitude) FROM seaport
    UNION ALL
    SELECT 'ship', 'shipname', shipid::VARCHAR, count(*) OVER (PARTITION BY shipname) FROM ship
    UNION ALL
    SELECT 'captain', 'passport', captainid::VARCHAR, count(*) OVER (PARTITION BY passeries, pasnumber) FROM captain
    UNION ALL
    SELECT 'shipclient', 'passport', clientid::VARCHAR, count(*) OVER (PARTITION BY passeries, pasnumber)
    FROM shipclient
    UNION ALL
    SELECT 'shipincruise', 'cruise_captain', cruiseid || ':' || shipid, count(*) OVER (PARTITION BY cruiseid, captainid)
    FROM shipincruise
)
WHERE group_size > 1
