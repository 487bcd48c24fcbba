SELECT topic, msg_partition, msg_offset, rejection_reason AS old_reason, CASE
        WHEN event_id IS NULL THEN 'missing_event_id'
        WHEN event_ts IS NULL THEN 'unparseable_timestamp'
        WHEN src_ip IS NULL THEN 'missing_src_ip'
        WHEN source IS NULL OR source NOT IN ('auth', 'firewall', 'web') THEN 'unknown_source'
    END AS new_reason, event_id, event_ts, source
FROM (
    SELECT * REPLACE (
        translate(trim(source, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS source,
        if(regexp_full_match(ts, '\d{10}'), to_timestamp(try_cast(ts AS BIGINT)), event_ts) AS event_ts
    )
    FROM {{parsed_archive}}
    WHERE rejection_reason IS NOT NULL
)
