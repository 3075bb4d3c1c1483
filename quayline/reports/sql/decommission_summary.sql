-- Ships written off per year in the five years before the report date, with the leading reasons.
WITH reasons AS (
    SELECT year(decommissiondate)::INTEGER AS year, reasonname, count(*) AS n
    FROM ship
    WHERE actid IS NOT NULL AND reasonname IS NOT NULL AND decommissiondate > DATE '2019-06-30'
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY n DESC) AS place FROM reasons
)
SELECT year, sum(n)::BIGINT AS ships,
       string_agg(reasonname, ', ' ORDER BY reasonname) FILTER (place = 1) AS top_reasons
FROM ranked
GROUP BY year
