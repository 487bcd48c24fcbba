SELECT *, event_ts::DATE AS event_date
FROM {{parsed_archive}}
WHERE rejection_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_ts, topic, msg_partition, msg_offset, raw_json) = 1
