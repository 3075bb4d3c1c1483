-- The heaviest leg on each cargo request's route, and the tonnage that it leaves.
WITH asked AS (
    SELECT DISTINCT r.*, paymentdate + 7 <= depdate AS early
    FROM booking_request r LEFT JOIN (portincruise JOIN cruise USING (cruiseid)) ON numberincruise = fromport
    WHERE kind = 'manifest'
), loads AS (
    SELECT request_seq, numberincruise AS leg,
           sum(list_sum([line.weight FOR line IN m.cargolines])) FILTER (early OR m.paymentdate IS NOT NULL) AS tonnes
    FROM asked r
    LEFT JOIN portincruise ON numberincruise >= r.fromport AND numberincruise < r.toport
    LEFT JOIN shipmanifest m ON m.shipid = r.shipid AND numberincruise >= m.fromport AND numberincruise < m.toport
    GROUP BY ALL
), peaks AS (
    SELECT request_seq, count(leg) AS legs, greatest(max(tonnes), 0)::DECIMAL(18,3) AS peak FROM loads GROUP BY ALL
)
SELECT request_seq, legs, peak, (tonnage - peak)::DECIMAL(18,3) AS headroom, coalesce(peak >= tonnage, false) AS is_full
FROM asked JOIN peaks USING (request_seq) LEFT JOIN ship USING (shipid)
