SELECT event_date, host, count(*) AS logins, count(*) FILTER (outcome = 'failure') AS failures,
    count(DISTINCT user_name) AS accounts
FROM {{dedup_events}}
WHERE source = 'auth' AND event_date BETWEEN '2025-03-08' AND '2025-03-10'
GROUP BY ALL
