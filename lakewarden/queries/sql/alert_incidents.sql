WITH marked AS (
    SELECT *,
        detected_at > lag(detected_at) OVER (PARTITION BY src_ip ORDER BY detected_at) + INTERVAL 30 MINUTE AS opens
    FROM {{attributable_alerts}}
)
SELECT src_ip, min(detected_at) AS started_at, max(detected_at) AS ended_at, count(*) AS alert_count,
    list(DISTINCT alert_type ORDER BY alert_type) AS alert_types, max(severity_rank) AS top_rank
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src_ip ORDER BY detected_at) AS incident FROM marked)
GROUP BY src_ip, incident
