WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY src_ip ORDER BY event_ts) + INTERVAL 10 MINUTE AS opens
    FROM security_events
)
SELECT src_ip, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS event_count,
    count(DISTINCT source) AS source_count, count(*) FILTER (source = 'auth' AND outcome = 'failure') AS failed_logins
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src_ip ORDER BY event_ts) AS session_no FROM marked)
GROUP BY src_ip, session_no
