-- Paid tonnes per cargo type and year, and how many went on a ship of another type.
SELECT year(paymentdate)::INTEGER AS year, cargo.typeid, count(*) AS line_count,
       sum(lines.weight)::DECIMAL(18,3) AS weight,
       count(DISTINCT manifestid) AS manifests, count(DISTINCT clientid) AS shippers,
       sum(CASE WHEN cargo.typeid = ship.typeid THEN 0 ELSE lines.weight END)::DECIMAL(18,3) AS mismatched_weight
FROM (SELECT manifestid, clientid, shipid, paymentdate, unnest(cargolines, recursive := true) FROM shipmanifest) lines
LEFT JOIN cargo USING (cargoid) LEFT JOIN ship USING (shipid)
WHERE paymentdate IS NOT NULL
GROUP BY 1, 2
