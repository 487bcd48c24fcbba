WITH techniques AS (
    SELECT src_ip, alert_type, count(*) AS alerts, sum(severity_rank) AS ranks,
        min(detected_at) AS earliest, max(detected_at) AS latest
    FROM {{alert_fact}}
    GROUP BY ALL
)
SELECT src_ip, sum(alerts)::BIGINT AS total_alerts, count(*) AS attack_techniques,
    list(alert_type ORDER BY alert_type) AS alert_types, min(earliest) AS first_seen, max(latest) AS last_seen,
    (sum(ranks) * count(*))::BIGINT AS risk_score,
    row_number() OVER (ORDER BY risk_score DESC, src_ip NULLS LAST) AS risk_position
FROM techniques
GROUP BY src_ip
