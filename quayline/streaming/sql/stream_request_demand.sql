-- Requests per cruise and day of sending.
SELECT cruiseid, sent_at::DATE AS sent_on,
       count(*) FILTER (kind = 'ticket') AS ticket_requests,
       count(*) FILTER (kind = 'manifest') AS manifest_requests,
       count(*) FILTER (paymentdate IS NULL) AS unpaid,
       coalesce(sum(list_sum([line.weight FOR line IN cargolines IF line.weight > 0]))
                FILTER (kind = 'manifest'), 0)::DECIMAL(18,3) AS requested_weight
FROM (SELECT DISTINCT * FROM booking_request WHERE kind IN ('ticket', 'manifest'))
JOIN portincruise ON numberincruise = fromport
GROUP BY ALL
