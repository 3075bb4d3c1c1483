-- The price of every ticket request.
SELECT request_seq, count(numberincruise) AS legs,
       (count(numberincruise) * CASE WHEN paymentdate IS NULL THEN 0.01 ELSE fare END)::DECIMAL(18,2) AS ticketcost
FROM (SELECT DISTINCT * FROM booking_request WHERE kind = 'ticket')
LEFT JOIN (SELECT shipid, unnest(cabins, recursive := true) FROM ship) USING (shipid, cabinid)
LEFT JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
GROUP BY request_seq, paymentdate, fare
