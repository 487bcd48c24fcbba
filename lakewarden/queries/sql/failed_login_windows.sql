SELECT date_trunc('minute', event_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end, src_ip,
    count(*) AS failed_attempts, count(DISTINCT user_name) AS distinct_users,
    list_sort(list_distinct(list(user_name))) AS targeted_users
FROM {{failed_logins}}
GROUP BY window_start, src_ip
