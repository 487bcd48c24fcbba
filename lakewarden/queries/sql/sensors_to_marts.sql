WITH log_messages AS (
    SELECT encode(to_json(r)::VARCHAR) AS msg_value, 'security-logs' AS topic, 0 AS msg_partition,
        row_number() OVER () AS msg_offset, TIMESTAMPTZ '2025-03-17 00:00:00Z' AS kafka_ts
    FROM (SELECT * RENAME (user_name AS "user") FROM sensor_records) r
), bruteforce_history AS {{stream_bruteforce_alerts}},
    portscan_history AS {{stream_portscan_alerts}},
    sqli_history AS {{stream_sqli_alerts}}
SELECT 'table' AS section, 'raw_events' AS label, count(*) AS total FROM log_messages
UNION ALL SELECT 'table', 'quarantine', count(*) FROM {{quarantined_messages}}
UNION ALL SELECT 'table', 'events', count(DISTINCT event_id) FROM {{valid_events}}
UNION ALL SELECT 'table', 'alerts_bruteforce', count(*) FROM bruteforce_history
UNION ALL SELECT 'table', 'alerts_portscan', count(*) FROM portscan_history
UNION ALL SELECT 'table', 'alerts_sqli', count(*) FROM sqli_history
UNION ALL SELECT 'table', 'fct_security_alerts', count(*) FROM {{alert_fact}}
UNION ALL SELECT 'table', 'agg_alerts_daily', count(*) FROM {{alerts_daily}}
UNION ALL SELECT 'table', 'dim_threat_actors', count(*) FROM {{threat_actors}}
UNION ALL SELECT 'check', concat_ws('.', model, column_name, check_name), failing_rows FROM {{alert_checks}}
UNION ALL SELECT 'risk', src_ip, risk_score FROM {{threat_actors}}
