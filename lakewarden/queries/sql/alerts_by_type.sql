SELECT alert_type, count(*) AS alert_count FROM {{alert_feed}} WHERE alert_type IS NOT NULL GROUP BY ALL
