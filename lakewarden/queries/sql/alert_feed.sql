SELECT detected_at, src_ip, alert_type, severity FROM {{alert_fact}}
