-- Stored manifests that are priced off the tariff.
WITH fees AS (
    SELECT numberincruise, unloadcost FROM portincruise JOIN seaport USING (portid)
), measured AS (
    SELECT *, (SELECT count(*) FROM portincruise WHERE numberincruise >= fromport AND numberincruise < toport) AS legs,
           coalesce(list_sum([line.weight FOR line IN cargolines]), 0)::DECIMAL(18,3) AS weight
    FROM shipmanifest
), repriced AS (
    SELECT manifestid, legs, weight, totalcost,
           round(CASE WHEN transpcost + a.unloadcost + b.unloadcost IS NULL THEN NULL
                      WHEN paymentdate IS NULL THEN 0.01 * legs * weight + 0.02 * (1 + costcoef * 0.01)
                      ELSE transpcost * legs * weight + (a.unloadcost + b.unloadcost) * (1 + costcoef * 0.01)
                 END, 2)::DECIMAL(18,2) AS expected
    FROM measured LEFT JOIN ship USING (shipid)
    LEFT JOIN fees a ON a.numberincruise = fromport LEFT JOIN fees b ON b.numberincruise = toport
)
SELECT *, (totalcost - expected)::DECIMAL(18,2) AS difference FROM repriced WHERE totalcost IS DISTINCT FROM expected
