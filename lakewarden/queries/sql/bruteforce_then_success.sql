WITH bursts AS (
    SELECT date_trunc('minute', event_ts) AS window_start, src_ip, count(*) AS failed_attempts,
        min(event_ts) AS began, list(user_name) AS tried
    FROM {{failed_logins}}
    GROUP BY ALL
    HAVING failed_attempts >= 10
)
SELECT window_start, src_ip, failed_attempts, min(event_ts) AS success_at,
    first(user_name ORDER BY event_ts, user_name) AS user_name, count(DISTINCT user_name) AS accounts_entered
FROM bursts JOIN {{successful_logins}} USING (src_ip)
WHERE list_contains(tried, user_name) AND event_ts BETWEEN began AND window_start + INTERVAL 11 MINUTE
GROUP BY ALL
