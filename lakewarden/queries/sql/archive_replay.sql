WITH parsed AS {{parsed_archive}}, security_events AS (FROM parsed WHERE rejection_reason IS NULL)
SELECT table_name, label, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'quarantine', rejection_reason, kafka_ts FROM parsed WHERE rejection_reason IS NOT NULL
    UNION ALL SELECT 'events', source, event_ts FROM {{archived_events}}
    UNION ALL SELECT 'alerts_bruteforce', severity, window_start FROM {{detect_bruteforce}}
    UNION ALL SELECT 'alerts_portscan', severity, window_start FROM {{detect_portscan}}
    UNION ALL SELECT 'alerts_sqli', severity, event_ts FROM {{detect_sqli}}
) AS written(table_name, label, ts)
GROUP BY ALL
