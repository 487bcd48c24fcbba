FROM {{alert_fact}} WHERE src_ip IS NOT NULL AND detected_at IS NOT NULL
