-- Requests sent more than an hour before one that arrived earlier.
WITH marked AS (
    SELECT *, epoch_us(max(sent_at) OVER (ORDER BY request_seq)) - epoch_us(sent_at) AS behind
    FROM (SELECT DISTINCT * FROM booking_request)
)
SELECT request_seq, kind, clientid, behind // 1000000 AS behind_seconds FROM marked WHERE behind > 3600000000
