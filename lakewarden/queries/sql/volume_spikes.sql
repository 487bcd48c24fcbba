WITH hourly AS (
    SELECT source, date_trunc('hour', event_ts) AS hour_start, count(*) AS event_count
    FROM {{dedup_events}}
    GROUP BY ALL
), history AS (
    SELECT own.* EXCLUDE (back), coalesce(past.event_count, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 25)) AS back FROM hourly) AS own
    LEFT JOIN hourly AS past ON past.source = own.source AND past.hour_start = own.hour_start - to_hours(back)
    WHERE own.hour_start >= (SELECT min(hour_start) FROM hourly) + INTERVAL 24 HOUR
)
SELECT source, hour_start, event_count, avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_sd,
    24 * event_count > sum(earlier)
        AND (24 * event_count - sum(earlier)) ** 2 > 9 * (24 * sum(earlier * earlier) - sum(earlier) ** 2) AS is_spike
FROM history
GROUP BY source, hour_start, event_count
