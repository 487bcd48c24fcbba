SELECT run_no, if(src_ip <> '', src_ip, 'unknown') AS msg_key, count(*) AS messages,
    count(DISTINCT event_id) AS event_ids, sum(bytes)::BIGINT AS total_bytes
FROM (VALUES (1), (2), (3)) AS runs(run_no)
JOIN sensor_records ON run_no > 1 OR source = 'web'
GROUP BY ALL
