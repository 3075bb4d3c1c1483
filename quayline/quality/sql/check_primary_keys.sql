-- Primary keys that inserts would repeat.
WITH inserted AS (
    SELECT tablename,
           CASE tablename WHEN 'seaport' THEN portid::VARCHAR WHEN 'cruise' THEN cruiseid::VARCHAR
                WHEN 'captain' THEN captainid::VARCHAR WHEN 'ship' THEN shipid::VARCHAR
                WHEN 'shipclient' THEN clientid::VARCHAR WHEN 'shipincruise' THEN cruiseid || ':' || shipid
           END AS row_key,
           count(DISTINCT change_seq) AS inserts, min(change_seq) AS first_change_seq
    FROM row_change
    WHERE op = 'insert'
    GROUP BY ALL
), stored AS (
    SELECT 'seaport' AS tablename, portid::VARCHAR AS row_key FROM seaport
    UNION SELECT 'cruise', cruiseid::VARCHAR FROM cruise
    UNION SELECT 'captain', captainid::VARCHAR FROM captain
    UNION SELECT 'ship', shipid::VARCHAR FROM ship
    UNION SELECT 'shipclient', clientid::VARCHAR FROM shipclient
    UNION SELECT 'shipincruise', cruiseid || ':' || shipid FROM shipincruise
)
SELECT tablename, row_key, (stored.row_key IS NOT NULL)::BIGINT AS stored_rows, inserts, first_change_seq
FROM inserted LEFT JOIN stored USING (tablename, row_key)
WHERE row_key IS NOT NULL AND stored_rows + inserts > 1
