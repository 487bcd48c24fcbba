SELECT *, event_ts::DATE AS event_date
FROM security_events
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY kafka_ts, event_ts, source, host NULLS FIRST, src_ip, dst_ip NULLS FIRST, dst_port NULLS FIRST,
        user_name NULLS FIRST, outcome NULLS FIRST, http_method NULLS FIRST, http_path NULLS FIRST,
        http_status NULLS FIRST, user_agent NULLS FIRST, bytes NULLS FIRST, ingested_at
)
