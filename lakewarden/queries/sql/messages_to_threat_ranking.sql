WITH security_events AS {{valid_events}},
    bruteforce_history AS {{detect_bruteforce}},
    portscan_history AS {{detect_portscan}},
    sqli_history AS {{detect_sqli}}
FROM {{threat_actors}}
