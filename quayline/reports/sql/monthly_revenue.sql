-- Payments per month and kind, with the year so far and the same month a year before.
WITH months AS (
    SELECT kind, date_trunc('month', paymentdate)::DATE AS month_start, count(*) AS bookings,
           sum(price)::DECIMAL(18,2) AS revenue
    FROM (SELECT 'ticket' AS kind, ticketcost AS price, paymentdate FROM ticket
          UNION ALL
          SELECT 'manifest', totalcost, paymentdate FROM shipmanifest)
    WHERE paymentdate IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       (SELECT sum(revenue) FROM months e
        WHERE e.kind = m.kind AND year(e.month_start) = year(m.month_start)
          AND e.month_start <= m.month_start)::DECIMAL(18,2) AS year_to_date,
       (SELECT revenue FROM months e
        WHERE e.kind = m.kind AND e.month_start = m.month_start - INTERVAL 1 YEAR) AS year_before
FROM months m
