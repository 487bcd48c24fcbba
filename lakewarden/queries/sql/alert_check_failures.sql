SELECT origin, detected_at, src_ip, alert_type, severity, problems FROM {{alerts_with_problems}} WHERE problems <> []
