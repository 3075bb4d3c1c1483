-- Stored tickets that are priced off the tariff.
WITH repriced AS (
    SELECT ticketid, count(numberincruise) AS legs, ticketcost,
           (count(numberincruise) * CASE WHEN paymentdate IS NULL THEN 0.01 ELSE fare END)::DECIMAL(18,2) AS expected
    FROM ticket
    LEFT JOIN (SELECT shipid, unnest(cabins, recursive := true) FROM ship) USING (shipid, cabinid)
    LEFT JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
    GROUP BY ticketid, ticketcost, paymentdate, fare
)
SELECT *, (ticketcost - expected)::DECIMAL(18,2) AS difference FROM repriced WHERE ticketcost IS DISTINCT FROM expected
