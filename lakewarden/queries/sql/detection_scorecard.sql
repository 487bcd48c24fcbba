WITH raised AS (
    SELECT alert_type, src_ip FROM {{detect_bruteforce}}
    UNION ALL SELECT alert_type, src_ip FROM {{detect_portscan}}
    UNION ALL SELECT alert_type, src_ip FROM {{detect_sqli}}
), verdicts AS (
    FROM ip_verdicts SEMI JOIN security_events USING (src_ip)
), counted AS (
    SELECT rule, count(src_ip) AS alerts, count(DISTINCT src_ip) AS flagged,
        count(DISTINCT src_ip) FILTER (malicious = 1) AS true_positives,
        count(DISTINCT src_ip) FILTER (malicious <> 1) AS false_positives,
        count(DISTINCT src_ip) FILTER (malicious IS NULL) AS unreviewed,
        (SELECT count(*) FROM verdicts WHERE malicious = 1) - true_positives AS missed
    FROM (VALUES ('brute_force'), ('port_scan'), ('sql_injection'), ('any')) AS rules(rule)
    LEFT JOIN raised ON rule IN (alert_type, 'any')
    LEFT JOIN verdicts USING (src_ip)
    GROUP BY rule
)
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
    true_positives / nullif(true_positives + missed, 0) AS rule_recall
FROM counted
