-- Paid and held seats per cabin and leg.
SELECT shipid, cabinid, numberincruise AS leg, count(paymentdate) AS paid,
       count(*) - count(paymentdate) AS held, seats
FROM ticket
JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
LEFT JOIN (SELECT shipid, unnest(cabins, recursive := true) FROM ship) USING (shipid, cabinid)
GROUP BY ALL
