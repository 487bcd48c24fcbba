-- The checks on a relation `alerts`, shaped like alerts_by_origin.
WITH models AS (
    SELECT *, 'stg_alerts_' || replace(origin, '_history', '') AS view_name FROM alerts
), checks(model, column_name, check_name, accepted) AS (
    SELECT unnest(['stg_alerts_bruteforce', 'stg_alerts_portscan', 'stg_alerts_sqli']), *
    FROM (VALUES ('detected_at', 'not_null', NULL), ('src_ip', 'not_null', NULL),
        ('severity', 'accepted_values', ['critical', 'high', 'medium', 'low']))
    UNION ALL VALUES ('fct_security_alerts', 'alert_id', 'not_null', NULL),
        ('fct_security_alerts', 'alert_id', 'unique', NULL),
        ('fct_security_alerts', 'alert_type', 'accepted_values', ['brute_force', 'port_scan', 'sql_injection']),
        ('dim_threat_actors', 'src_ip', 'not_null', NULL),
        ('dim_threat_actors', 'src_ip', 'unique', NULL)
), cells(model, column_name, cell) AS (
    SELECT view_name, 'detected_at', detected_at::VARCHAR FROM models
    UNION ALL SELECT view_name, 'src_ip', src_ip FROM models
    UNION ALL SELECT view_name, 'severity', severity FROM models
    UNION ALL SELECT 'fct_security_alerts', 'alert_id', alert_id FROM models
    UNION ALL SELECT 'fct_security_alerts', 'alert_type', alert_type FROM models
    UNION ALL SELECT DISTINCT 'dim_threat_actors', 'src_ip', src_ip FROM models
), verdicts AS (
    SELECT *, CASE check_name
            WHEN 'not_null' THEN cell IS NULL AND copies IS NOT NULL
            WHEN 'unique' THEN copies > 1
            ELSE NOT list_contains(accepted, cell)
        END AS fails
    FROM checks
    LEFT JOIN (SELECT *, count(cell) OVER (PARTITION BY model, column_name, cell) AS copies FROM cells)
        USING (model, column_name)
)
SELECT model, column_name, check_name, count(*) FILTER (fails) AS failing_rows,
    count(DISTINCT cell) FILTER (fails) AS bad_values, failing_rows = 0 AS passed
FROM verdicts
GROUP BY model, column_name, check_name
