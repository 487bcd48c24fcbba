WITH alerts AS (SELECT *, detected_at::DATE AS raised_on FROM {{attributable_alerts}})
SELECT alert_date, src_ip, count(*) AS alerts_7d, count(DISTINCT alert_type) AS techniques_7d,
    (sum(severity_rank) * techniques_7d)::BIGINT AS risk_7d,
    row_number() OVER (PARTITION BY alert_date ORDER BY risk_7d DESC, src_ip) AS day_position,
    alert_date = min(alert_date) OVER (PARTITION BY src_ip) AS is_new
FROM (SELECT DISTINCT src_ip, raised_on AS alert_date FROM alerts) JOIN alerts USING (src_ip)
WHERE raised_on BETWEEN alert_date - 6 AND alert_date
GROUP BY alert_date, src_ip
