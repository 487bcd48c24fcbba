FROM {{alert_fact}}
SELECT alert_type, src_ip, evidence, detected_at
WHERE detected_at >= TIMESTAMPTZ '2025-03-16 23:00:00Z' AND severity = 'critical'
