SELECT origin,
    md5(format('{}{}{}+00{}', alert_type, src_ip, timezone('UTC', detected_at)::VARCHAR, evidence)) AS alert_id,
    * EXCLUDE (origin), coalesce(list_position(['low', 'medium', 'high', 'critical'], severity), 1) AS severity_rank
FROM (
    SELECT 'bruteforce_history' AS origin, * FROM {{staged_bruteforce}}
    UNION ALL SELECT 'portscan_history', * FROM {{staged_portscan}}
    UNION ALL SELECT 'sqli_history', * FROM {{staged_sqli}}
)
