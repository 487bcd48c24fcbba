SELECT * EXCLUDE (withdrawn)
FROM threat_feed
QUALIFY row_number() OVER (PARTITION BY indicator_id ORDER BY revision DESC, received_at DESC) = 1 AND NOT withdrawn
