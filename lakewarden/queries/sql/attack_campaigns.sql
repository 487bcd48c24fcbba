WITH RECURSIVE links AS (
    SELECT DISTINCT a.src_ip, b.src_ip AS other
    FROM {{hourly_failures}} AS a JOIN {{hourly_failures}} AS b USING (user_name, hour_start)
), labels(src_ip, label) AS (
    SELECT src_ip, src_ip FROM links GROUP BY src_ip HAVING src_ip = min(other)
    UNION SELECT other, label FROM labels JOIN links USING (src_ip) WHERE label < other
)
SELECT src_ip, min(label) AS campaign, count(*) OVER (PARTITION BY campaign) AS campaign_size
FROM labels
GROUP BY src_ip
