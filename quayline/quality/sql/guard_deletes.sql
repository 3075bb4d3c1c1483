-- Whether each requested delete would orphan other rows.
WITH deletes AS (
    SELECT DISTINCT change_seq, tablename,
           CASE tablename WHEN 'seaport' THEN portid WHEN 'cruise' THEN cruiseid WHEN 'captain' THEN captainid
                WHEN 'ship' THEN shipid ELSE clientid END AS row_id
    FROM row_change
    WHERE op = 'delete' AND tablename IN ('seaport', 'cruise', 'captain', 'ship', 'shipclient')
), parents(tablename, row_id, n) AS (
    SELECT 'seaport', portid, (SELECT count(*) FROM portincruise c WHERE c.portid = p.portid) FROM seaport p
    UNION ALL
    SELECT 'cruise', cruiseid, (SELECT count(*) FROM portincruise c WHERE c.cruiseid = p.cruiseid)
                               + (SELECT count(*) FROM shipincruise c WHERE c.cruiseid = p.cruiseid)
    FROM cruise p
    UNION ALL
    SELECT 'captain', captainid, (SELECT count(*) FROM shipincruise c WHERE c.captainid = p.captainid) FROM captain p
    UNION ALL
    SELECT 'shipclient', clientid, (SELECT count(*) FROM ticket c WHERE c.clientid = p.clientid)
                                   + (SELECT count(*) FROM shipmanifest c WHERE c.clientid = p.clientid)
    FROM shipclient p
    UNION ALL
    SELECT 'ship', shipid, (SELECT count(*) FROM shipincruise c WHERE c.shipid = p.shipid)
                           + (SELECT count(*) FROM shipmanifest c WHERE c.shipid = p.shipid)
                           + len(cabins) + (actid IS NOT NULL)::INTEGER
    FROM ship p
)
SELECT change_seq, tablename, row_id, coalesce(n, 0) AS children,
       CASE WHEN n IS NULL THEN 'NOT_FOUND' WHEN n > 0 THEN 'FOREIGN_KEY' ELSE 'ALLOWED' END AS outcome
FROM deletes LEFT JOIN parents USING (tablename, row_id)
