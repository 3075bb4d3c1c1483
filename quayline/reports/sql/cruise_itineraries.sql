-- The route of every cruise as text.
SELECT cruiseid, count(numberincruise) AS port_calls,
       coalesce(string_agg(coalesce(portname, '?'), ' > ' ORDER BY numberincruise)
                FILTER (numberincruise IS NOT NULL), '') AS route,
       count(DISTINCT countrycode) AS countries,
       count(numberincruise) > 1 AND arg_min(portid, numberincruise) = arg_max(portid, numberincruise) AS round_trip
FROM cruise LEFT JOIN portincruise USING (cruiseid) LEFT JOIN seaport USING (portid)
GROUP BY cruiseid
