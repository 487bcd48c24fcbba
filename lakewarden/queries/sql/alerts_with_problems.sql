SELECT *, list_sort(list_distinct([
        CASE WHEN alert_type NOT IN ('brute_force', 'port_scan', 'sql_injection') THEN 'bad_alert_type' END,
        CASE WHEN severity NOT IN ('critical', 'high', 'medium', 'low') THEN 'bad_severity' END,
        CASE WHEN alert_id IS NULL THEN 'null_alert_id' END,
        CASE WHEN detected_at IS NULL THEN 'null_detected_at' END,
        CASE WHEN src_ip IS NULL THEN 'null_src_ip' END,
        CASE WHEN count(alert_id) OVER (PARTITION BY alert_id) > 1 THEN 'repeated_alert_id' END
    ])) AS problems
FROM {{alerts_by_origin}}
