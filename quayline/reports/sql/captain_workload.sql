-- Days at sea, longest spell and shortest rest, from one row per captain and day.
WITH sailed AS (
    SELECT DISTINCT captainid, cruiseid, depdate, ardate
    FROM shipincruise JOIN cruise USING (cruiseid)
    WHERE ardate >= depdate
), sea_days AS (
    SELECT DISTINCT captainid, unnest(range(depdate - DATE '1970-01-01', ardate - DATE '1970-01-01' + 1)) AS day
    FROM sailed
), spells AS (
    SELECT captainid, count(*) AS days,
           min(day) - lag(max(day)) OVER (PARTITION BY captainid ORDER BY spell) - 1 AS rest
    FROM (SELECT *, day - row_number() OVER (PARTITION BY captainid ORDER BY day) AS spell FROM sea_days)
    GROUP BY captainid, spell
)
SELECT c.captainid, (SELECT count(*) FROM sailed s WHERE s.captainid = c.captainid) AS cruises,
       coalesce(sum(days), 0)::BIGINT AS days_at_sea,
       coalesce(max(days), 0)::INTEGER AS longest_spell,
       min(rest)::INTEGER AS shortest_rest
FROM captain c LEFT JOIN spells USING (captainid)
GROUP BY c.captainid
