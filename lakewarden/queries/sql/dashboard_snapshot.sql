SELECT 'counter' AS panel, unnest(['events', 'source_ips']) AS label, unnest([event_count, source_ips]) AS total
FROM {{event_totals}}
UNION ALL SELECT 'counter', 'alerts', count(*) FROM {{alert_feed}}
UNION ALL SELECT 'counter', 'quarantined', count(rejection_reason) FROM {{parsed_archive}}
UNION ALL SELECT 'by_type', * FROM {{alerts_by_type}}
UNION ALL SELECT 'by_severity', * FROM {{alerts_by_severity}}
