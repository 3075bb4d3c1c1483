-- Changes that would leave a required column null.
WITH required AS (
    SELECT tablename, unnest(names) AS column_name
    FROM (VALUES
        ('seaport', ['latitude', 'longitude', 'portname', 'staycost', 'unloadcost', 'countrycode']),
        ('cruise', ['depdate', 'ardate', 'distance', 'warships']),
        ('captain', ['passeries', 'pasnumber', 'lname', 'fname', 'patr', 'seniority', 'permiss']),
        ('ship', ['shipname', 'shiptype', 'status', 'made', 'servcost', 'shiprank']),
        ('shipclient', ['passeries', 'pasnumber', 'lname', 'fname', 'patr', 'photo']),
        ('shipmanifest', ['totalcost'])) listed(tablename, names)
), sent AS (
    SELECT DISTINCT change_seq, tablename, op,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS object
    FROM row_change
    WHERE op IN ('insert', 'update')
), judged AS (
    SELECT change_seq, if(object IS NULL, 'payload', column_name) AS column_name, tablename,
           CASE WHEN object IS NULL THEN 'MALFORMED'
                WHEN json_type(object, required.column_name) = 'NULL' THEN 'EXPLICIT_NULL'
                WHEN json_type(object, required.column_name) IS NULL AND op = 'insert'
                     AND required.column_name NOT IN ('warships', 'seniority', 'made', 'servcost', 'photo')
                THEN 'OMITTED'
           END AS rule
    FROM sent JOIN required USING (tablename)
)
SELECT DISTINCT * FROM judged WHERE rule IS NOT NULL
