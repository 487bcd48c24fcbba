FROM security_events WHERE source = 'firewall' AND dst_ip IS NOT NULL AND dst_port IS NOT NULL
