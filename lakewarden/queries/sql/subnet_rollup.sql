SELECT network, count(*) AS alert_count, count(DISTINCT src_ip) AS attackers, sum(severity_rank)::BIGINT AS rank_sum,
    max(detected_at) AS last_seen
FROM (
    SELECT *, unnest(CASE WHEN regexp_full_match(src_ip, {{ipv4_pattern}})
        THEN ['all', format('{}.{}.{}.0/24', o[1], o[2], o[3]), format('{}.{}.0.0/16', o[1], o[2]), o[1] || '.0.0.0/8']
        ELSE ['all', 'other'] END) AS network
    FROM (SELECT *, split(src_ip, '.') AS o FROM {{alert_fact}})
)
GROUP BY network
