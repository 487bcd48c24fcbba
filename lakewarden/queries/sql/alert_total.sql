SELECT count(*) AS alert_count FROM {{alert_feed}}
