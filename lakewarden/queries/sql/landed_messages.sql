-- The raw table, without the clock time of landing.
SELECT decode(msg_key) AS kafka_key, decode(msg_value) AS raw_json, topic, msg_partition, msg_offset, kafka_ts
FROM log_messages
