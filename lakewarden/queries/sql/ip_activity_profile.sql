WITH events AS {{dedup_events}}, agents AS (
    SELECT src_ip, user_agent AS top_agent
    FROM events
    WHERE source = 'web' AND user_agent IS NOT NULL
    GROUP BY src_ip, user_agent
    QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY count(*) DESC, user_agent) = 1
)
SELECT src_ip, count(*) AS event_count, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
    count(DISTINCT event_date) AS active_days,
    count(*) FILTER (source = 'auth' AND outcome = 'failure') AS failed_logins,
    count(DISTINCT user_name) FILTER (source = 'auth') AS accounts,
    count(*) FILTER (source = 'firewall' AND outcome = 'deny') AS denied,
    count(DISTINCT dst_port) FILTER (source = 'firewall') AS ports,
    count(DISTINCT dst_ip) FILTER (source = 'firewall') AS targets,
    count(*) FILTER (source = 'web' AND http_status >= 400) AS web_errors,
    top_agent, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM events LEFT JOIN agents USING (src_ip)
GROUP BY ALL
