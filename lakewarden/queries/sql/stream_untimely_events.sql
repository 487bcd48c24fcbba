WITH runs AS (
    SELECT *, 1 + (kafka_ts >= '2025-03-10 00:00:00Z')::INT + (kafka_ts >= '2025-03-14 12:00:00Z')::INT AS run_no,
        event_ts > kafka_ts + INTERVAL 30 SECOND AS is_ahead
    FROM security_events
), compared AS (
    SELECT *, max(event_ts) FILTER (NOT is_ahead)
        OVER (ORDER BY run_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM runs
)
SELECT run_no, host, CASE
        WHEN is_ahead THEN 'ahead'
        WHEN event_ts <= date_trunc('millisecond', newest) - INTERVAL 10 MINUTE THEN 'late'
        ELSE 'accepted'
    END AS status, count(*) AS row_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM compared
GROUP BY ALL
