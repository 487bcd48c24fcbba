SELECT hour_start, src_ip, count(*) AS accounts, sum(failures)::BIGINT AS failed_attempts,
    max(failures) AS most_per_account, count(entered.user_name) AS accounts_entered
FROM {{hourly_failures}}
LEFT JOIN (
    SELECT DISTINCT date_trunc('hour', event_ts) AS hour_start, src_ip, user_name FROM {{successful_logins}}
) AS entered
    USING (hour_start, src_ip, user_name)
GROUP BY ALL
HAVING accounts >= 10
