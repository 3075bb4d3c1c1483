-- The list handling charge of every cargo request.
WITH fees AS (SELECT numberincruise, unloadcost FROM portincruise JOIN seaport USING (portid))
SELECT DISTINCT request_seq, a.unloadcost AS fee_from, b.unloadcost AS fee_to,
       ((a.unloadcost + b.unloadcost) * (1 + costcoef * 0.01))::DECIMAL(18,6) AS handling
FROM booking_request LEFT JOIN ship USING (shipid)
LEFT JOIN fees a ON a.numberincruise = fromport LEFT JOIN fees b ON b.numberincruise = toport
WHERE kind = 'manifest'
