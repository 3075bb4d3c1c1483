-- Runs of one client's requests with no pause above 30 minutes.
WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY clientid ORDER BY sent_at) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM booking_request WHERE clientid IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY clientid ORDER BY sent_at) AS visit FROM marked
)
SELECT clientid, min(sent_at) AS started_at, max(sent_at) AS ended_at,
       count(*) AS requests, count(DISTINCT ticketid) AS ticket_ids
FROM numbered
GROUP BY clientid, visit
