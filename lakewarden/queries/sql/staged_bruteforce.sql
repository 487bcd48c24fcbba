SELECT window_start AS detected_at, src_ip, alert_type, severity, failed_attempts AS event_count,
    format('failed logins: {}, users targeted: {}', failed_attempts, distinct_users) AS evidence
FROM bruteforce_history
