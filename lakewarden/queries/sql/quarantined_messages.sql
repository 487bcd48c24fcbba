-- The quarantine, without the clock time of landing.
SELECT raw_json, kafka_ts, rejection_reason FROM {{parsed_messages}} WHERE rejection_reason IS NOT NULL
