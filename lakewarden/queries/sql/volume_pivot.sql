PIVOT {{volume_per_minute}} ON source IN ('auth', 'firewall', 'web') USING max(event_count)
