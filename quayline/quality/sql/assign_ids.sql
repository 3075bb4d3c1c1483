-- Consecutive new keys for the inserts that bring none.
WITH inserts AS (
    SELECT DISTINCT change_seq, tablename,
           CASE tablename WHEN 'seaport' THEN portid WHEN 'cruise' THEN cruiseid WHEN 'captain' THEN captainid
                WHEN 'ship' THEN shipid ELSE clientid END AS row_id
    FROM row_change
    WHERE op = 'insert' AND tablename IN ('seaport', 'cruise', 'captain', 'ship', 'shipclient')
), taken AS (
    SELECT tablename, row_id FROM inserts
    UNION SELECT 'seaport', portid FROM seaport
    UNION SELECT 'cruise', cruiseid FROM cruise
    UNION SELECT 'captain', captainid FROM captain
    UNION SELECT 'ship', shipid FROM ship
    UNION SELECT 'shipclient', clientid FROM shipclient
)
SELECT change_seq, tablename,
       (SELECT coalesce(max(row_id), 0) FROM taken WHERE taken.tablename = inserts.tablename)
       + row_number() OVER (PARTITION BY tablename ORDER BY change_seq) AS new_id
FROM inserts
WHERE row_id IS NULL
