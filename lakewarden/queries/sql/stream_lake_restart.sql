-- The job stops after the messages that arrived before 12:00:30 on March 15.
WITH messages AS (
    SELECT *, if(kafka_ts < TIMESTAMPTZ '2025-03-15 12:00:30Z', 1, 2) AS read_in FROM {{parsed_messages}}
), so_far AS (
    SELECT *, unnest(range(read_in, 4))::INT AS run_no FROM messages
), valid AS (
    FROM so_far WHERE rejection_reason IS NULL
), windowed AS (
    SELECT *, date_trunc('minute', event_ts) + INTERVAL 3 MINUTE AS closes_at,
        max(event_ts) FILTER (read_in = 1) OVER (PARTITION BY source) AS newest_at_stop,
        max(event_ts) OVER (PARTITION BY source, run_no) AS newest
    FROM valid
    WHERE source = 'firewall' OR source = 'auth' AND outcome = 'failure'
), written(run_no, table_name) AS (
    SELECT run_no, 'raw_events' FROM so_far
    UNION ALL SELECT run_no, 'quarantine' FROM so_far WHERE rejection_reason IS NOT NULL
    UNION ALL
    SELECT run_no, 'events' FROM valid
    WHERE read_in = 1
        OR (event_ts + INTERVAL 10 MINUTE
            > (SELECT date_trunc('millisecond', max(event_ts)) FROM valid WHERE read_in = 1)) IS NOT FALSE
    GROUP BY run_no, event_id
    UNION ALL
    SELECT run_no, if(source = 'auth', 'alerts_bruteforce', 'alerts_portscan') FROM windowed
    WHERE closes_at <= newest AND (read_in = 1 OR (closes_at > newest_at_stop) IS NOT FALSE)
    GROUP BY run_no, source, closes_at, src_ip
    HAVING if(source = 'auth', count(*) >= 10, count(DISTINCT dst_port) >= 20)
    UNION ALL
    SELECT run_no, 'alerts_sqli' FROM valid WHERE source = 'web' AND regexp_matches(http_path, {{injection_pattern}})
), listed AS (
    SELECT run_no::INT AS run_no,
        unnest(['raw_events', 'quarantine', 'events', 'alerts_bruteforce', 'alerts_portscan', 'alerts_sqli'])
            AS table_name
    FROM range(1, 4) AS runs(run_no)
)
SELECT run_no, table_name, count(written.run_no) AS row_count
FROM listed LEFT JOIN written USING (run_no, table_name)
GROUP BY ALL
