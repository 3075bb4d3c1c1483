-- The captains with a permit who are ashore on all days of each cruise after the report date.
WITH sailings AS (SELECT * FROM cruise WHERE ardate >= depdate), judged AS (
    SELECT c.cruiseid, k.captainid, seniority, k.captainid IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM shipincruise a JOIN sailings other USING (cruiseid)
        WHERE a.captainid = k.captainid AND other.depdate <= c.ardate AND c.depdate <= other.ardate) AS free
    FROM sailings c LEFT JOIN captain k ON permiss
    WHERE c.depdate > DATE '2024-06-30'
)
SELECT cruiseid, count(*) FILTER (free) AS free_captains,
       first(captainid ORDER BY seniority DESC, captainid) FILTER (free) AS most_senior
FROM judged
GROUP BY cruiseid
