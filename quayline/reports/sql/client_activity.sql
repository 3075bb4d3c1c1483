-- Paid bookings per client; each distinct route length counts once per kind of booking.
WITH trips AS (
    SELECT clientid, fromport, toport - fromport + 1 AS span, true AS seat FROM ticket WHERE paymentdate IS NOT NULL
    UNION ALL
    SELECT clientid, fromport, toport - fromport + 1, false FROM shipmanifest WHERE paymentdate IS NOT NULL
)
SELECT clientid, passeries, pasnumber, lname, fname, patr,
       count(*) FILTER (NOT seat) AS manifests, count(*) FILTER (seat) AS tickets,
       (coalesce(sum(DISTINCT span) FILTER (seat), 0)
        + coalesce(sum(DISTINCT span) FILTER (NOT seat), 0))::BIGINT AS ports,
       count(DISTINCT cruiseid) AS cruises
FROM trips JOIN shipclient USING (clientid) JOIN portincruise ON numberincruise = fromport
GROUP BY ALL
ORDER BY clientid
