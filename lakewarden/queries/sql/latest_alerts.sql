SELECT (row_number() OVER (ORDER BY detected_at DESC, src_ip, alert_type, severity))::INT AS row_no, *
FROM {{alert_feed}}
QUALIFY row_no <= 50
