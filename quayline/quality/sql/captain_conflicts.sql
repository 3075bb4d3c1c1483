-- Pairs of one captain's cruises that share a day.
WITH commands AS (SELECT captainid, cruiseid, depdate, ardate FROM shipincruise JOIN cruise USING (cruiseid))
SELECT DISTINCT captainid, a.cruiseid AS cruiseid_a, b.cruiseid AS cruiseid_b,
       greatest(a.depdate, b.depdate) AS overlap_from, least(a.ardate, b.ardate) AS overlap_to
FROM commands a JOIN commands b USING (captainid)
WHERE a.cruiseid < b.cruiseid AND a.depdate <= b.ardate AND b.depdate <= a.ardate
