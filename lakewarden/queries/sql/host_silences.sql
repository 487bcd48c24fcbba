WITH gaps AS (
    SELECT host, event_ts AS silent_from, lead(event_ts) OVER (PARTITION BY host ORDER BY event_ts) AS resumed
    FROM security_events
    WHERE host IS NOT NULL AND event_ts <= '2025-03-17 00:00:00Z'
)
SELECT host, silent_from, coalesce(resumed, '2025-03-17 00:00:00Z') AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds, resumed IS NULL AS ongoing
FROM gaps
WHERE silent_until > silent_from + INTERVAL 15 MINUTE
