-- Only ASCII can complete a signature, so escapes of other bytes are simply left in place.
WITH RECURSIVE decoded(http_path, layers, plain) AS (
    SELECT DISTINCT http_path, 0, http_path FROM security_events
    UNION ALL
    SELECT http_path, layers + 1, array_to_string([
            CASE WHEN piece = '+' THEN ' ' WHEN piece LIKE '\%_%' ESCAPE '\' THEN url_decode(piece) ELSE piece END
            FOR piece IN regexp_extract_all(plain, '%[0-7][0-9a-fA-F]|[%+]|[^%+]+')
        ], '')
    FROM decoded
    WHERE layers < 2 AND NOT regexp_matches(plain, {{injection_pattern}})
)
SELECT event_id, event_ts, src_ip, http_path, http_status, layers AS rounds,
    if(http_status = 200, 'high', 'medium') AS severity
FROM security_events JOIN decoded USING (http_path)
WHERE source = 'web' AND layers > 0 AND regexp_matches(plain, {{injection_pattern}})
