WITH models(model, tier, row_count) AS (
    SELECT 'stg_alerts_bruteforce', 1, count(*) FROM bruteforce_history
    UNION ALL SELECT 'stg_alerts_portscan', 1, count(*) FROM portscan_history
    UNION ALL SELECT 'stg_alerts_sqli', 1, count(*) FROM sqli_history
    UNION ALL SELECT 'fct_security_alerts', 2, count(*) FROM {{alert_fact}}
    UNION ALL SELECT 'agg_alerts_daily', 3, count(*) FROM {{alerts_daily}}
    UNION ALL SELECT 'dim_threat_actors', 3, count(*) FROM {{threat_actors}}
), tested AS (
    SELECT model, tier, row_count, (count(*) FILTER (NOT passed))::INT AS failed_checks
    FROM models LEFT JOIN {{alert_checks}} USING (model)
    GROUP BY ALL
), runs AS (
    SELECT *, mode = 'gated' AND tier > (SELECT min(tier) FROM tested WHERE failed_checks > 0) AS held_back
    FROM (SELECT *, unnest(['ungated', 'gated']) AS mode FROM tested)
)
SELECT mode, model, if(held_back, 'skipped', if(failed_checks = 0, 'passed', 'failed')) AS status,
    if(held_back, NULL, row_count) AS row_count, if(held_back, NULL, failed_checks) AS failed_checks
FROM runs
