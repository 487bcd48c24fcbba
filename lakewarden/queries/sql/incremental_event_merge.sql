-- Batches follow arrival time, so an id is inserted by the batch that holds its first arrival.
WITH firsts AS {{dedup_events}}, batches(batch_no, begins, ends, is_retry) AS (
    VALUES (1, TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2025-03-10 00:00:00Z', false),
        (2, '2025-03-10 00:00:00Z', '2025-03-16 00:00:00Z', false),
        (3, '2025-03-16 00:00:00Z', 'infinity', false),
        (4, '2025-03-10 00:00:00Z', '2025-03-16 00:00:00Z', true)
), merges AS (
    SELECT batch_no, count(event_id) AS inserted, count(DISTINCT event_date) AS dates_touched,
        (SELECT count(*) FROM security_events e WHERE e.kafka_ts >= begins AND e.kafka_ts < ends) AS input_rows
    FROM batches LEFT JOIN firsts ON kafka_ts >= begins AND kafka_ts < ends AND NOT is_retry
    GROUP BY batch_no, begins, ends
)
SELECT batch_no, input_rows, inserted, input_rows - inserted AS skipped, dates_touched,
    (sum(inserted) OVER (ORDER BY batch_no))::BIGINT AS table_rows
FROM merges
