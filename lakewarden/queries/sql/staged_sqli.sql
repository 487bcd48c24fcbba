SELECT event_ts AS detected_at, src_ip, alert_type, severity, 1::BIGINT AS event_count,
    format('{} {} -> {}', http_method, http_path, http_status) AS evidence
FROM sqli_history
