-- The value that each insert ends up with in every column that has a default.
WITH defaults(tablename, column_name, fallback) AS (VALUES
    ('cruise', 'warships', '0'), ('captain', 'seniority', '0'), ('ship', 'made', '2024-06-30'),
    ('ship', 'servcost', '100.00'), ('shipclient', 'photo', 'no-photo')
), sent AS (
    SELECT DISTINCT change_seq, tablename, op,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS object
    FROM row_change
    WHERE op IN ('insert', 'update')
)
SELECT change_seq, column_name, tablename,
       if(column_name IN json_keys(object), object ->> column_name, fallback) AS final_value,
       column_name NOT IN json_keys(object) AS defaulted
FROM sent JOIN defaults USING (tablename)
WHERE op = 'insert' AND object IS NOT NULL
