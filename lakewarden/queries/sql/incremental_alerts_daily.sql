SELECT detected_at::DATE AS alert_date, alert_type, severity, count() AS alert_count,
    count(DISTINCT src_ip) AS distinct_attackers, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM (
    SELECT *, if(detected_at >= '2025-03-16 12:00:00Z', 2, if(detected_at >= '2025-02-01 12:00:00Z', 1, 3)) AS batch_no
    FROM {{alert_feed}}
)
GROUP BY ALL
