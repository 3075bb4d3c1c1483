-- Each id and name of the four folded lookups, and whether either is ambiguous.
WITH entries AS (
    SELECT * FROM (
        SELECT 'country' AS lookup, countrycode AS lookup_id, countryname AS name, [] AS others FROM seaport
        UNION ALL
        SELECT 'cargotype', typeid, typename, [costcoef] FROM cargo
        UNION ALL
        SELECT 'cabintype', cabin.typeid, cabin.typename, [cabin.seats, cabin.fare]
        FROM (SELECT unnest(cabins) AS cabin FROM ship)
        UNION ALL
        SELECT 'decommissionreason', reasonid, reasonname, [] FROM ship
    )
    WHERE lookup_id IS NOT NULL AND name IS NOT NULL
)
SELECT DISTINCT lookup, lookup_id, name,
       count(*) OVER (PARTITION BY lookup, lookup_id, name) AS uses,
       count(DISTINCT (name, others)) OVER (PARTITION BY lookup, lookup_id) AS versions,
       count(DISTINCT lookup_id) OVER (PARTITION BY lookup, name) AS name_holders,
       versions > 1 OR name_holders > 1 AS clash
FROM entries
