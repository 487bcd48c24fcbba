SELECT dst_ip, dst_port, count(DISTINCT src_ip) AS scanners, count(DISTINCT (src_ip, window_start)) AS scans,
    min(event_ts) AS first_found, max(event_ts) AS last_found
FROM {{addressed_connections}} JOIN {{detect_portscan}} USING (src_ip)
WHERE outcome = 'allow' AND window_start = date_trunc('minute', event_ts)
GROUP BY ALL
