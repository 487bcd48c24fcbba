WITH gaps AS (
    SELECT *, epoch_us(event_ts)
        - lag(epoch_us(event_ts)) OVER (PARTITION BY src_ip, dst_ip, dst_port ORDER BY event_ts) AS gap
    FROM (SELECT DISTINCT src_ip, dst_ip, dst_port, event_ts FROM {{addressed_connections}})
)
SELECT src_ip, dst_ip, dst_port, count(*) AS connections, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
    avg(gap) / 1e6 AS mean_gap_s, stddev_pop(gap) / 1e6 AS sd_gap_s
FROM gaps
GROUP BY ALL
HAVING connections >= 10 AND sd_gap_s <= mean_gap_s / 10
