SELECT date_trunc('minute', event_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end, src_ip,
    count(DISTINCT dst_port) AS distinct_ports, count(*) AS connection_attempts,
    list_sort(list_distinct(list(dst_ip))) AS target_hosts
FROM security_events
WHERE source = 'firewall'
GROUP BY window_start, src_ip
