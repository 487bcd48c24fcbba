-- The rows of a relation `raw` with their raw_json parsed and validated.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{') THEN raw_json END::JSON AS j
    FROM raw
), fields AS (
    SELECT * EXCLUDE (j),
        j ->> 'event_id' AS event_id,
        j ->> 'ts' AS ts,
        CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
            THEN try_cast(ts AS TIMESTAMPTZ) END AS event_ts,
        j ->> 'source' AS source,
        j ->> 'host' AS host,
        j ->> 'src_ip' AS src_ip,
        j ->> 'dst_ip' AS dst_ip,
        CASE WHEN json_type(j, 'dst_port') LIKE '%INT' THEN try_cast(j ->> 'dst_port' AS INT) END AS dst_port,
        j ->> 'user' AS user_name,
        j ->> 'outcome' AS outcome,
        j ->> 'http_method' AS http_method,
        j ->> 'http_path' AS http_path,
        CASE WHEN json_type(j, 'http_status') LIKE '%INT' THEN try_cast(j ->> 'http_status' AS INT) END AS http_status,
        j ->> 'user_agent' AS user_agent,
        CASE WHEN json_type(j, 'bytes') LIKE '%INT' THEN try_cast(j ->> 'bytes' AS BIGINT) END AS bytes
    FROM documents
)
SELECT *, CASE
        WHEN event_id IS NULL THEN 'missing_event_id'
        WHEN event_ts IS NULL THEN 'unparseable_timestamp'
        WHEN src_ip IS NULL THEN 'missing_src_ip'
        WHEN source IS NULL OR source NOT IN ('auth', 'firewall', 'web') THEN 'unknown_source'
    END AS rejection_reason
FROM fields
