-- The lines of each cargo request that would go aboard, taken one per step of the recursion.
WITH RECURSIVE asked AS (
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
), lines AS (
    SELECT request_seq, line_no, line.weight, CASE WHEN cargo.typeid = ship.typeid THEN tonnage - peak END AS room
    FROM (SELECT *, generate_subscripts(cargolines, 1) AS line_no, unnest(cargolines) AS line FROM asked)
    JOIN peaks USING (request_seq) LEFT JOIN cargo ON cargo.cargoid = line.cargoid LEFT JOIN ship USING (shipid)
), steps(request_seq, step, aboard, loaded, sound) AS (
    SELECT request_seq, 0::BIGINT, []::BIGINT[], 0::DECIMAL(18,3), cargolines IS NOT NULL FROM asked
    UNION ALL
    SELECT s.request_seq, line_no,
           if(loaded + weight <= room, list_append(aboard, line_no), aboard),
           if(loaded + weight <= room, loaded + weight, loaded),
           sound AND if(loaded + weight <= room, weight > 0, weight IS NOT NULL)
    FROM steps s JOIN lines ON lines.request_seq = s.request_seq AND line_no = step + 1
), plans AS (
    SELECT * FROM steps QUALIFY step = max(step) OVER (PARTITION BY request_seq)
)
SELECT request_seq,
       CASE WHEN sound THEN coalesce(array_to_string(aboard, ','), '') END AS loaded_lines,
       CASE WHEN sound THEN step - len(aboard) END AS skipped,
       CASE WHEN sound THEN loaded END AS loaded_weight
FROM plans
