-- Paid revenue of every cruise less its stay fees and service costs.
WITH paid AS (
    SELECT fromport, ticketcost AS price FROM ticket WHERE paymentdate IS NOT NULL
    UNION ALL
    SELECT fromport, totalcost FROM shipmanifest WHERE paymentdate IS NOT NULL
), figures AS (
    SELECT cruiseid,
           (SELECT coalesce(sum(price), 0) FROM paid JOIN portincruise p ON fromport = numberincruise
            WHERE p.cruiseid = c.cruiseid)::DECIMAL(18,2) AS revenue,
           (SELECT coalesce(sum(staycost), 0) FROM portincruise p JOIN seaport USING (portid)
            WHERE p.cruiseid = c.cruiseid)::DECIMAL(18,2) AS stay_cost,
           (SELECT coalesce(sum(servcost), 0) FROM shipincruise a JOIN ship USING (shipid)
            WHERE a.cruiseid = c.cruiseid)::DECIMAL(18,2) AS service_cost
    FROM cruise c
)
SELECT *, (revenue - stay_cost - service_cost)::DECIMAL(18,2) AS margin FROM figures
