WITH security_events AS {{valid_events}}
FROM {{detect_portscan}}
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(event_ts) FROM security_events WHERE source = 'firewall')
