WITH attempts AS (
    SELECT *, count(*) FILTER (outcome = 'success') OVER (
            PARTITION BY src_ip, user_name ORDER BY event_ts, outcome ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS streak
    FROM security_events
    WHERE source = 'auth' AND user_name IS NOT NULL AND outcome IN ('failure', 'success')
)
SELECT src_ip, user_name, max(event_ts) FILTER (outcome = 'success') AS success_at,
    count(*) FILTER (outcome = 'failure') AS failed_attempts, min(event_ts) AS first_failure_at
FROM attempts
GROUP BY src_ip, user_name, streak
HAVING success_at IS NOT NULL AND failed_attempts >= 10
