WITH raw AS (SELECT decode(msg_value) AS raw_json, topic, msg_partition, msg_offset, kafka_ts FROM log_messages)
FROM {{parsed_raw_text}}
