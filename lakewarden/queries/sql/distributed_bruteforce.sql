SELECT hour_start, user_name, sum(failures)::BIGINT AS failed_attempts, count(*) AS source_ips,
    first(src_ip ORDER BY failures DESC, src_ip) AS top_ip, max(failures) AS top_ip_failures
FROM {{hourly_failures}}
GROUP BY ALL
HAVING failed_attempts >= 10 AND source_ips >= 5
