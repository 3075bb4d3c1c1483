-- The captains tied for most assignments, measured over their cruises with a route.
WITH leaders AS (
    SELECT captainid, lname, fname, patr
    FROM captain JOIN shipincruise USING (captainid)
    GROUP BY captainid, lname, fname, patr
    QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
)
SELECT captainid, lname, fname, patr,
       count(DISTINCT shipid) FILTER (shiptype = 'carg') AS cargo_ships,
       count(DISTINCT shipid) FILTER (shiptype = 'pass') AS passenger_ships,
       count(*) AS port_calls, count(DISTINCT countrycode) AS countries
FROM leaders
JOIN shipincruise USING (captainid) JOIN cruise USING (cruiseid)
JOIN portincruise USING (cruiseid) JOIN seaport USING (portid)
LEFT JOIN ship USING (shipid)
GROUP BY ALL
