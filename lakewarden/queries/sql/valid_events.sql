SELECT * EXCLUDE (raw_json, topic, msg_partition, msg_offset, kafka_ts, ts, rejection_reason), kafka_ts
FROM {{parsed_messages}}
WHERE rejection_reason IS NULL
