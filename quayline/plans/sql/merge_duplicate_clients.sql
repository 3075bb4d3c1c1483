-- Clients merged into the first holder of their passport, with the bookings that move.
SELECT clientid, min(clientid) OVER (PARTITION BY passeries, pasnumber) AS survivor_id,
       (SELECT count(*) FROM ticket t WHERE t.clientid = c.clientid) AS tickets_moved,
       (SELECT count(*) FROM shipmanifest m WHERE m.clientid = c.clientid) AS manifests_moved
FROM shipclient c
QUALIFY clientid != survivor_id
