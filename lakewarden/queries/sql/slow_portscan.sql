WITH probes AS (
    SELECT *, date_trunc('minute', event_ts) AS window_start
    FROM security_events
    WHERE source = 'firewall' AND dst_port IS NOT NULL
)
SELECT event_ts::DATE AS event_date, src_ip, count(DISTINCT dst_port) AS distinct_ports,
    max(windows.distinct_ports) AS minute_peak, count(DISTINCT window_start) AS active_minutes,
    count(DISTINCT dst_ip) AS targets, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM probes JOIN {{port_probe_windows}} AS windows USING (src_ip, window_start)
GROUP BY ALL
HAVING count(DISTINCT dst_port) >= 20 AND minute_peak < 20
