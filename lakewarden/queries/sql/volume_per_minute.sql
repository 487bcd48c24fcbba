SELECT date_trunc('minute', event_ts) AS minute_start, source, count(*) AS event_count
FROM {{dedup_events}}
GROUP BY ALL
