WITH lateness AS (
    SELECT source, greatest(0, max(epoch_us(event_ts)) OVER earlier - epoch_us(event_ts)) AS late_us
    FROM security_events
    WINDOW earlier AS (ORDER BY epoch_us(kafka_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source, delay_minutes, count(*) AS total_rows,
    count(*) FILTER (late_us > delay_minutes * 60000000::BIGINT) AS late_rows,
    late_rows / total_rows AS late_share, max(late_us) AS max_lateness_us
FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60]) AS delay_minutes FROM lateness)
GROUP BY source, delay_minutes
