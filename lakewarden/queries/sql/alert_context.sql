SELECT src_ip, detected_at, alert_count,
    count(*) FILTER (near AND source = 'auth') AS auth_events,
    count(*) FILTER (near AND source = 'firewall') AS firewall_events,
    count(*) FILTER (near AND source = 'web') AS web_events,
    max(event_ts) FILTER (source = 'auth' AND outcome = 'success' AND event_ts <= detected_at) AS last_login_at
FROM (
    SELECT *, abs(epoch_us(event_ts) - epoch_us(detected_at)) <= 1800000000 AS near
    FROM (SELECT src_ip, detected_at, count(*) AS alert_count FROM {{attributable_alerts}} GROUP BY ALL)
    LEFT JOIN security_events USING (src_ip)
)
GROUP BY ALL
