SELECT src_ip, scan_at,
    count(*) FILTER (origin = 'bruteforce_history') AS bruteforce_alerts,
    count(*) FILTER (origin = 'sqli_history') AS sqli_alerts,
    min(detected_at) FILTER (origin = 'bruteforce_history') AS first_bruteforce_at,
    min(detected_at) FILTER (origin = 'sqli_history') AS first_sqli_at
FROM (SELECT DISTINCT src_ip, window_start AS scan_at FROM portscan_history)
JOIN {{alerts_by_origin}} USING (src_ip)
WHERE origin <> 'portscan_history' AND detected_at > scan_at AND detected_at <= scan_at + INTERVAL 24 HOUR
GROUP BY ALL
