FROM security_events WHERE source = 'auth' AND outcome = 'failure'
