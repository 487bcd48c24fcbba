-- The first run reads the messages that arrived before 12:00:30 on March 15.
WITH valid AS (
    SELECT *, kafka_ts < TIMESTAMPTZ '2025-03-15 12:00:30Z' AS in_first_run FROM {{valid_events}}
), kept AS (
    SELECT event_id FROM valid
    WHERE in_first_run
        OR (event_ts + INTERVAL 10 MINUTE
            > (SELECT date_trunc('millisecond', max(event_ts)) FROM valid WHERE in_first_run)) IS NOT FALSE
), earliest AS (
    FROM valid QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_ts, source) = 1
)
SELECT event_ts::DATE AS event_date, source, count(*) AS arrived_ids,
    count(*) FILTER (event_id NOT IN (FROM kept)) AS missing_ids
FROM earliest
GROUP BY ALL
