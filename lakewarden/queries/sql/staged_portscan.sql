SELECT window_start AS detected_at, src_ip, alert_type, severity, connection_attempts AS event_count,
    format('distinct ports probed: {}', distinct_ports) AS evidence
FROM portscan_history
