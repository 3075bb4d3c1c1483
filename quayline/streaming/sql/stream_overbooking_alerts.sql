-- Paid tickets that find their cabin full on some leg.
WITH oversold AS (
    SELECT ticketid, shipid, cabinid, numberincruise AS leg
    FROM ticket
    JOIN (SELECT shipid, unnest(cabins, recursive := true) FROM ship) USING (shipid, cabinid)
    JOIN portincruise ON numberincruise >= fromport AND numberincruise < toport
    WHERE paymentdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipid, cabinid, numberincruise ORDER BY ticketid) > seats
)
SELECT ticketid, shipid, cabinid, count(*) AS oversold_legs, min(leg) AS first_leg FROM oversold GROUP BY ALL
