WITH security_events AS {{valid_events}}
FROM {{detect_sqli}}
