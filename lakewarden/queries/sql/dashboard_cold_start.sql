SELECT 1 AS stage, 0 AS event_count, 0 AS source_ips, 0 AS alert_count, 0::BIGINT AS quarantined
UNION ALL SELECT 2, *, 0, 0 FROM {{event_totals}}
UNION ALL SELECT 3, *, (SELECT count(*) FROM {{alert_feed}}), 0 FROM {{event_totals}}
