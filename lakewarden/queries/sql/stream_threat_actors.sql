SELECT * EXCLUDE (risk_position) FROM {{threat_actors}} WHERE src_ip IS NOT NULL
