SELECT * EXCLUDE (raw_json, kafka_ts, ts) FROM {{parsed_messages}}
