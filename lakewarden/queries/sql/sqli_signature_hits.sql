WITH signatures(signature, pattern) AS (
    VALUES ('tautology', '''\s*or\s*''?1''?\s*=\s*''?1'), ('union_select', 'union\s+(?-i:[sS])elect'),
        ('comment', '--'), ('drop_table', ';\s*drop\s+table')
), matches AS (
    SELECT *, count(*) OVER (PARTITION BY request_no) AS signatures_matched
    FROM (SELECT *, row_number() OVER () AS request_no FROM {{detect_sqli}})
    JOIN signatures ON regexp_matches(http_path, pattern, 'i')
)
SELECT signature, count(request_no) AS hits, count(*) FILTER (signatures_matched = 1) AS sole_hits,
    count(*) FILTER (http_status = 200) AS answered_200, count(DISTINCT src_ip) AS attackers
FROM signatures LEFT JOIN matches USING (signature)
GROUP BY ALL
