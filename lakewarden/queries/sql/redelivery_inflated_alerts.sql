FROM (
    SELECT date_trunc('minute', event_ts) AS window_start, src_ip,
        count(*) AS failed_attempts, count(DISTINCT event_id) AS unique_attempts,
        if(failed_attempts >= 30, 'critical', if(failed_attempts >= 10, 'high', 'none')) AS severity,
        if(unique_attempts >= 30, 'critical', if(unique_attempts >= 10, 'high', 'none')) AS unique_severity
    FROM {{failed_logins}}
    GROUP BY window_start, src_ip
)
WHERE severity <> unique_severity
