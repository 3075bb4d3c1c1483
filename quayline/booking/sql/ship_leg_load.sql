-- Paid and held tonnes per ship and leg.
SELECT shipid, numberincruise AS leg,
       coalesce(sum(weight) FILTER (paymentdate IS NOT NULL), 0)::DECIMAL(18,3) AS paid,
       coalesce(sum(weight) FILTER (paymentdate IS NULL), 0)::DECIMAL(18,3) AS held,
       tonnage
FROM (SELECT shipid, fromport, toport, paymentdate, unnest(cargolines, recursive := true) FROM shipmanifest)
JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
LEFT JOIN ship USING (shipid)
GROUP BY ALL
