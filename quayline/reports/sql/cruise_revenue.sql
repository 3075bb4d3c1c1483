-- Calls, convoy size and paid revenue of the cruises since a year before the report date.
WITH figures AS (
    SELECT c.*,
           (SELECT count(*) FROM portincruise p WHERE p.cruiseid = c.cruiseid) AS port_calls,
           (SELECT count(DISTINCT shipid) FROM shipincruise a WHERE a.cruiseid = c.cruiseid) + warships AS ships,
           (SELECT coalesce(sum(ticketcost), 0) FROM ticket JOIN portincruise p ON fromport = numberincruise
            WHERE p.cruiseid = c.cruiseid AND paymentdate IS NOT NULL)::DECIMAL(18,2) AS passenger_revenue,
           (SELECT coalesce(sum(totalcost), 0) FROM shipmanifest JOIN portincruise p ON fromport = numberincruise
            WHERE p.cruiseid = c.cruiseid AND paymentdate IS NOT NULL)::DECIMAL(18,2) AS cargo_revenue
    FROM cruise c
    WHERE depdate > DATE '2023-06-30'
)
SELECT *, (passenger_revenue + cargo_revenue)::DECIMAL(18,2) AS total_revenue FROM figures
