SELECT date_trunc('hour', event_ts) AS hour_start, src_ip, user_name, count(*) AS failures
FROM {{failed_logins}}
WHERE user_name IS NOT NULL
GROUP BY ALL
