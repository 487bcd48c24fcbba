WITH RECURSIVE critical AS (
    FROM bruteforce_history WHERE severity = 'critical' AND src_ip IS NOT NULL AND window_start IS NOT NULL
), notified(src_ip, paged_at, previous) AS (
    SELECT src_ip, min(window_start), NULL::TIMESTAMPTZ FROM critical GROUP BY src_ip
    UNION ALL
    SELECT src_ip, min(window_start), paged_at
    FROM notified JOIN critical USING (src_ip)
    WHERE window_start >= paged_at + INTERVAL 60 MINUTE
    GROUP BY src_ip, paged_at
)
SELECT src_ip, paged_at, max(failed_attempts) FILTER (window_start = paged_at) AS failed_attempts,
    count(*) FILTER (window_start > previous AND window_start < paged_at) AS suppressed_before
FROM notified JOIN critical USING (src_ip)
GROUP BY ALL
