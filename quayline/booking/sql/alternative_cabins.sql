-- The cheapest free cabin on the same ship for each ticket request whose own cabin is full.
WITH asked AS (
    SELECT DISTINCT request_seq, shipid, cabinid AS wanted, fromport, toport, paymentdate + 7 <= depdate AS early
    FROM booking_request LEFT JOIN (portincruise JOIN cruise USING (cruiseid)) ON numberincruise = fromport
    WHERE kind = 'ticket'
), choices AS (
    SELECT * FROM asked JOIN (SELECT shipid, unnest(cabins, recursive := true) FROM ship) USING (shipid)
), sold AS (
    SELECT shipid, cabinid, numberincruise, count(*) AS taken, count(paymentdate) AS paid
    FROM ticket JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
    GROUP BY ALL
), judged AS (
    SELECT request_seq, wanted, cabinid, fare,
           bool_or(numberincruise IS NOT NULL AND coalesce(if(early, taken, paid), 0) >= seats) AS is_full
    FROM choices
    LEFT JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
    LEFT JOIN sold USING (shipid, cabinid, numberincruise)
    GROUP BY ALL
)
SELECT request_seq, count(*) FILTER (NOT is_full) AS free_cabins,
       first(cabinid ORDER BY fare, cabinid) FILTER (NOT is_full) AS offered_cabinid,
       min(fare) FILTER (NOT is_full) AS offered_fare
FROM judged
GROUP BY request_seq
HAVING bool_or(is_full AND cabinid = wanted)
