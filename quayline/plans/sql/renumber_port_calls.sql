-- Each call's number once every cruise's calls are consecutive, and the bookings that name it.
WITH started AS (
    SELECT *, min(numberincruise) OVER (PARTITION BY cruiseid) AS first_call FROM portincruise
), routes AS (
    SELECT fromport, toport FROM ticket UNION ALL SELECT fromport, toport FROM shipmanifest
), ends AS (
    SELECT fromport AS call FROM routes UNION ALL SELECT toport FROM routes WHERE toport != fromport
)
SELECT numberincruise, cruiseid,
       row_number() OVER (ORDER BY first_call, numberincruise) AS new_number,
       coalesce(uses, 0) AS children,
       CASE WHEN new_number = numberincruise THEN 'UNCHANGED' WHEN children > 0 THEN 'FOREIGN_KEY' ELSE 'ALLOWED' END
           AS outcome
FROM started LEFT JOIN (SELECT call, count(*) AS uses FROM ends GROUP BY call) ON call = numberincruise
