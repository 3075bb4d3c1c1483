-- Sent values that do not fit their type or would be rounded.
WITH declared(tablename, column_name, kind, size, scale) AS (VALUES
    ('seaport', 'latitude', 'decimal', 6, 4), ('seaport', 'longitude', 'decimal', 7, 4),
    ('seaport', 'portname', 'text', 200, 0), ('seaport', 'staycost', 'decimal', 9, 2),
    ('seaport', 'unloadcost', 'decimal', 9, 2), ('seaport', 'countrycode', 'bigint', 0, 0),
    ('cruise', 'depdate', 'date', 0, 0), ('cruise', 'ardate', 'date', 0, 0),
    ('cruise', 'distance', 'decimal', 10, 1), ('cruise', 'warships', 'int', 0, 0),
    ('captain', 'passeries', 'int', 0, 0), ('captain', 'pasnumber', 'int', 0, 0),
    ('captain', 'lname', 'text', 30, 0), ('captain', 'fname', 'text', 30, 0), ('captain', 'patr', 'text', 30, 0),
    ('captain', 'seniority', 'int', 0, 0), ('captain', 'permiss', 'boolean', 0, 0),
    ('ship', 'shipname', 'text', 30, 0), ('ship', 'shiptype', 'text', 4, 0), ('ship', 'status', 'text', 3, 0),
    ('ship', 'made', 'date', 0, 0), ('ship', 'servcost', 'decimal', 9, 2), ('ship', 'shiprank', 'text', 1, 0),
    ('ship', 'typeid', 'bigint', 0, 0), ('ship', 'tonnage', 'decimal', 9, 3), ('ship', 'transpcost', 'decimal', 9, 3),
    ('shipclient', 'passeries', 'int', 0, 0), ('shipclient', 'pasnumber', 'int', 0, 0),
    ('shipclient', 'lname', 'text', 30, 0), ('shipclient', 'fname', 'text', 30, 0),
    ('shipclient', 'patr', 'text', 30, 0), ('shipclient', 'photo', 'text', 500, 0),
    ('shipmanifest', 'totalcost', 'decimal', 8, 2), ('shipmanifest', 'paymentdate', 'date', 0, 0)
), sent AS (
    SELECT DISTINCT change_seq, tablename, op,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS object
    FROM row_change
    WHERE op IN ('insert', 'update')
), sent_values AS (
    SELECT *, object ->> column_name AS sent_value, split_part(sent_value, '.', 2) AS fraction,
           -- The absolute value in tenths of the last stored digit.
           try_cast(ltrim(split_part(sent_value, '.', 1), '-') || rpad(fraction, scale + 1, '0') AS HUGEINT) AS tenths
    FROM sent JOIN declared USING (tablename)
)
SELECT change_seq, column_name, tablename,
       CASE kind
           WHEN 'text' THEN if(length(sent_value) > size, 'TOO_LONG', NULL)
           WHEN 'boolean' THEN if(sent_value IN ('true', 'false'), NULL, 'BAD_FORMAT')
           WHEN 'date' THEN if(sent_value SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                               AND try_cast(sent_value AS DATE) >= DATE '0001-01-01', NULL, 'BAD_FORMAT')
           WHEN 'decimal' THEN CASE
               WHEN sent_value NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN 'BAD_FORMAT'
               WHEN tenths IS NULL OR length(((tenths + 5) // 10)::VARCHAR) > size THEN 'NUMERIC_OVERFLOW'
               WHEN length(rtrim(fraction, '0')) > scale THEN 'ROUNDED' END
           ELSE CASE
               WHEN sent_value NOT SIMILAR TO '-?[0-9]+' THEN 'BAD_FORMAT'
               WHEN if(kind = 'int', try_cast(sent_value AS INTEGER), try_cast(sent_value AS BIGINT)) IS NULL
               THEN 'NUMERIC_OVERFLOW' END
       END AS rule,
       sent_value
FROM sent_values
WHERE sent_value IS NOT NULL AND rule IS NOT NULL
