WITH events AS {{dedup_events}},
    logins AS (FROM events WHERE source = 'auth' AND outcome = 'success' AND user_name IS NOT NULL)
SELECT e.event_id, e.event_ts, e.source, e.src_ip, first(l.user_name ORDER BY l.event_ts DESC, l.user_name) AS account,
    max(l.event_ts) AS login_at, count(DISTINCT l.user_name) > 1 AS ambiguous
FROM events e
LEFT JOIN logins l ON l.src_ip = e.src_ip AND l.event_ts BETWEEN e.event_ts - INTERVAL 8 HOUR AND e.event_ts
WHERE e.source IN ('firewall', 'web')
GROUP BY ALL
