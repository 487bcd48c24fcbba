WITH loads AS (
    SELECT src_ip, event_ts,
        count(*) OVER (PARTITION BY src_ip ORDER BY epoch_us(event_ts) RANGE 59999999 PRECEDING) AS in_last_minute,
        count(*) OVER (PARTITION BY src_ip, date_trunc('minute', event_ts)) AS in_clock_minute
    FROM {{failed_logins}}
)
SELECT src_ip, event_ts::DATE AS event_date, max(in_last_minute) AS peak_failures,
    first(event_ts ORDER BY in_last_minute DESC, event_ts) AS peak_at,
    max(in_clock_minute) AS minute_peak, minute_peak < 10 AS missed
FROM loads
GROUP BY src_ip, event_date
HAVING peak_failures >= 10
