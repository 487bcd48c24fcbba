WITH mentions(target_kind, target_name, src_ip, detected_at) AS (
    SELECT 'account', unnest(list_distinct(targeted_users)), src_ip, window_start FROM bruteforce_history
    UNION ALL SELECT 'address', unnest(list_distinct(target_hosts)), src_ip, window_start FROM portscan_history
    UNION ALL SELECT 'web_host', host, src_ip, event_ts FROM sqli_history WHERE host IS NOT NULL
)
SELECT target_kind, (row_number() OVER (PARTITION BY target_kind ORDER BY count(*) DESC, target_name))::INT AS row_no,
    target_name, count(*) AS alert_count, count(DISTINCT src_ip) AS attackers, max(detected_at) AS last_seen
FROM mentions
GROUP BY target_kind, target_name
QUALIFY row_no <= 20
