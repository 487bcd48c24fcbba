SELECT event_id, event_ts, event_ts::DATE AS event_date, source, host, src_ip, dst_ip, dst_port, user_name, outcome,
    http_method, http_path, http_status, user_agent, bytes, kafka_ts
FROM {{parsed_messages}}
WHERE rejection_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_ts, topic, msg_partition, msg_offset) = 1
