WITH members AS (
    SELECT kafka_ts, raw_json, unnest(list_distinct(json_keys(raw_json))) AS json_key
    FROM raw_archive
    WHERE json_valid(raw_json)
), typed AS (
    SELECT kafka_ts, json_key, (raw_json -> ('/' || json_key))::VARCHAR AS member, CASE
            WHEN member = 'null' THEN 'null'
            WHEN member IN ('true', 'false') THEN 'boolean'
            WHEN member[1] = '"' THEN 'string'
            WHEN member[1] = '{' THEN 'object'
            WHEN member[1] = '[' THEN 'array'
            ELSE if(regexp_full_match(member, '-?\d+'), 'integer', 'decimal')
        END AS json_type
    FROM members
)
SELECT json_key, json_type, count(*) AS messages, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen, CASE
        WHEN json_key IN ('dst_port', 'http_status', 'bytes')
            THEN if(json_type IN ('null', 'integer'), 'expected', 'wrong_type')
        WHEN json_key IN ('event_id', 'ts', 'source', 'host', 'src_ip', 'dst_ip', 'user', 'outcome', 'http_method',
            'http_path', 'user_agent') THEN if(json_type IN ('null', 'string'), 'expected', 'wrong_type')
        ELSE 'unknown_key'
    END AS status
FROM typed
GROUP BY json_key, json_type
