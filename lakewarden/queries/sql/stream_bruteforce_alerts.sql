WITH security_events AS {{valid_events}}
FROM {{detect_bruteforce}}
WHERE window_end + INTERVAL 2 MINUTE
    <= (SELECT max(event_ts) FROM security_events WHERE source = 'auth' AND outcome = 'failure')
