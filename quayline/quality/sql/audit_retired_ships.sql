-- Ships whose status, decommission act and later cruises contradict each other.
SELECT shipid, status, decommissiondate,
       if(decommissiondate IS NULL, status = 'dec', status != 'dec') AS status_mismatch,
       count(*) FILTER (depdate > decommissiondate) AS later_cruises,
       max(depdate) FILTER (depdate > decommissiondate) AS last_departure
FROM ship LEFT JOIN shipincruise USING (shipid) LEFT JOIN cruise USING (cruiseid)
GROUP BY shipid, status, decommissiondate
HAVING status_mismatch OR later_cruises > 0
