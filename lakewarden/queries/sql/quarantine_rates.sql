SELECT date_trunc('hour', kafka_ts) AS hour_start, count(*) AS messages,
    count(*) FILTER (rejection_reason IS NULL) AS accepted,
    count(*) FILTER (rejection_reason = 'missing_event_id') AS missing_event_id,
    count(*) FILTER (rejection_reason = 'unparseable_timestamp') AS unparseable_timestamp,
    count(*) FILTER (rejection_reason = 'missing_src_ip') AS missing_src_ip,
    count(*) FILTER (rejection_reason = 'unknown_source') AS unknown_source,
    count(rejection_reason) / count(*) AS rejected_share
FROM {{parsed_messages}}
GROUP BY ALL
