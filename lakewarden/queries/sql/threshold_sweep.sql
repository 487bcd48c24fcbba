WITH candidates(alert_type, threshold, escalation) AS (
    SELECT 'brute_force', unnest([5, 10, 15, 20, 30, 50]), 3
    UNION ALL SELECT 'port_scan', unnest([10, 20, 30, 40, 60, 100]), 2
), windows(kind, src_ip, measure) AS (
    SELECT 'brute_force', src_ip, failed_attempts FROM {{failed_login_windows}}
    UNION ALL SELECT 'port_scan', src_ip, distinct_ports FROM {{port_probe_windows}}
)
SELECT alert_type, threshold, count(measure) AS alerts, count(DISTINCT src_ip) AS attackers,
    count(*) FILTER (measure >= threshold * escalation) AS escalated
FROM candidates LEFT JOIN windows ON kind = alert_type AND measure >= threshold
GROUP BY ALL
