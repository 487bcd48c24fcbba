SELECT detected_at::DATE AS alert_date, alert_type, severity,
    count() AS alert_count, count(DISTINCT src_ip) AS distinct_attackers
FROM {{alert_fact}}
GROUP BY ALL
