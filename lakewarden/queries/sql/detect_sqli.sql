SELECT event_ts, src_ip, host, http_method, http_path, http_status, user_agent,
    'sql_injection' AS alert_type, if(http_status = 200, 'high', 'medium') AS severity
FROM security_events
WHERE source = 'web' AND regexp_matches(http_path, {{injection_pattern}})
