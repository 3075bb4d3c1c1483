-- The captains tied for most cruises with a route, if they have had a passenger ship.
WITH leaders AS (
    SELECT captainid, lname, fname, patr, count(DISTINCT cruiseid) AS score,
           count(*) AS port_calls, count(DISTINCT countrycode) AS countries
    FROM captain
    JOIN shipincruise USING (captainid) JOIN cruise USING (cruiseid)
    JOIN portincruise USING (cruiseid) JOIN seaport USING (portid)
    GROUP BY captainid, lname, fname, patr
    QUALIFY rank() OVER (ORDER BY count(DISTINCT cruiseid) DESC) = 1
), liners AS (
    SELECT captainid, count(DISTINCT shipid) AS passenger_ships
    FROM shipincruise JOIN ship USING (shipid)
    WHERE shiptype = 'pass'
    GROUP BY captainid
)
SELECT captainid, lname, fname, patr, score - passenger_ships AS cruises_less_passenger_ships,
       passenger_ships, port_calls, countries
FROM leaders JOIN liners USING (captainid)
