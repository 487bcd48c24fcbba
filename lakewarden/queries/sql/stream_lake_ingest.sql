SELECT table_name, label, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'raw_events', 'all', kafka_ts FROM log_messages
    UNION ALL SELECT 'quarantine', rejection_reason, kafka_ts FROM {{quarantined_messages}}
    UNION ALL SELECT 'events', source, event_ts FROM {{stream_clean_events}}
    UNION ALL SELECT 'alerts_bruteforce', severity, window_start FROM {{stream_bruteforce_alerts}}
    UNION ALL SELECT 'alerts_portscan', severity, window_start FROM {{stream_portscan_alerts}}
    UNION ALL SELECT 'alerts_sqli', severity, event_ts FROM {{stream_sqli_alerts}}
) AS written(table_name, label, ts)
GROUP BY ALL
