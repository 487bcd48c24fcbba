WITH judged AS (
    SELECT *, event_date < DATE '2025-03-10'
        AND NOT EXISTS (FROM bruteforce_history h WHERE h.src_ip = e.src_ip AND severity = 'critical') AS expires
    FROM {{dedup_events}} e
)
SELECT event_date, source, count(*) AS rows_before, count(*) FILTER (NOT expires) AS rows_after,
    count(*) FILTER (expires) AS rows_expired, coalesce(sum(bytes) FILTER (expires), 0)::BIGINT AS bytes_expired
FROM judged
GROUP BY ALL
