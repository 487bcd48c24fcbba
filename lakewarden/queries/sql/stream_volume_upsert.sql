SELECT date_trunc('minute', event_ts) AS minute_start, source, count(*) AS event_count,
    sum(bytes)::BIGINT AS total_bytes, max(kafka_ts) AS last_arrival
FROM security_events
GROUP BY ALL
