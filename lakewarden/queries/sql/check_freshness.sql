SELECT *, date_diff('minute', newest_event, as_of) AS lag_minutes, coalesce(lag_minutes > 15, true) AS is_stale
FROM (
    SELECT unnest(['2025-03-17 00:00:00Z', '2025-03-17 00:14:59Z', '2025-03-17 00:15:00Z'])::TIMESTAMPTZ AS as_of,
        max(event_ts) AS newest_event
    FROM security_events
)
