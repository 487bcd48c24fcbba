SELECT severity, count(*) AS alert_count FROM {{alert_feed}} WHERE severity IS NOT NULL GROUP BY ALL
