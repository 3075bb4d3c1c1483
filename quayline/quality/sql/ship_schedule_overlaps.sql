-- Assignments of a ship that share a day with its other cruises.
WITH sailings AS (SELECT * FROM shipincruise JOIN cruise USING (cruiseid) WHERE ardate >= depdate)
SELECT shipid, a.cruiseid, count(*) AS clashes
FROM sailings a JOIN sailings b USING (shipid)
WHERE a.cruiseid != b.cruiseid AND a.depdate <= b.ardate AND b.depdate <= a.ardate
GROUP BY ALL
