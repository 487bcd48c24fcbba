WITH logins AS {{successful_logins}}, pairs AS (
    SELECT user_name, src_ip, min(event_ts) AS first_login FROM logins GROUP BY ALL
)
SELECT user_name, pairs.src_ip, first_login, count(DISTINCT logins.src_ip) AS known_ips,
    max(event_ts) AS previous_login, first(logins.src_ip ORDER BY event_ts DESC, logins.src_ip) AS previous_ip
FROM pairs JOIN logins USING (user_name)
WHERE first_login >= '2025-03-10 00:00:00Z' AND event_ts < first_login
GROUP BY ALL
HAVING min(event_ts) < '2025-03-10 00:00:00Z'
