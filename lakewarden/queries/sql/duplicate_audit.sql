SELECT event_id, count(*) AS copies,
    count(DISTINCT (event_ts, source, host, src_ip, dst_ip, dst_port, user_name, outcome, http_method, http_path,
        http_status, user_agent, bytes)) AS versions,
    min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival,
    greatest(max(kafka_ts) - min(kafka_ts), max(event_ts) - min(event_ts)) > INTERVAL 10 MINUTE AS beyond_horizon
FROM security_events
GROUP BY event_id
HAVING copies > 1
