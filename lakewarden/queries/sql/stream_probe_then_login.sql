SELECT logins.event_id, src_ip, logins.event_ts AS login_at, count(DISTINCT denied.event_id) AS denials,
    count(DISTINCT denied.dst_port) AS denied_ports, max(denied.event_ts) AS last_denied_at
FROM {{successful_logins}} AS logins JOIN security_events AS denied USING (src_ip)
WHERE denied.source = 'firewall' AND denied.outcome = 'deny'
    AND epoch_us(logins.event_ts) - epoch_us(denied.event_ts) BETWEEN 0 AND 600000000
GROUP BY ALL
