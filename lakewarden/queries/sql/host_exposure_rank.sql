WITH RECURSIVE edges AS (
    SELECT DISTINCT src_ip, dst_ip FROM security_events
    WHERE source = 'firewall' AND outcome = 'allow' AND src_ip <> dst_ip
), nodes AS (
    SELECT address, count(*) FILTER (NOT calls) AS in_degree, count(*) FILTER (calls) AS out_degree,
        count(*) OVER () AS n
    FROM (SELECT unnest([src_ip, dst_ip]) AS address, unnest([true, false]) AS calls FROM edges)
    GROUP BY address
), scores(step, address, score, out_degree) AS (
    SELECT 0, address, 1 / n, out_degree FROM nodes
    UNION ALL
    SELECT (SELECT max(step) + 1 FROM scores), nodes.address,
        0.15 / n + 0.85 * (coalesce(sum(callers.score / callers.out_degree), 0)
            + (SELECT coalesce(sum(score), 0) FROM scores WHERE out_degree = 0) / n),
        nodes.out_degree
    FROM nodes
    LEFT JOIN edges ON dst_ip = nodes.address
    LEFT JOIN scores AS callers ON callers.address = src_ip
    WHERE (SELECT max(step) FROM scores) < 20
    GROUP BY nodes.address, nodes.out_degree, n
)
SELECT address, score, in_degree, nodes.out_degree FROM scores JOIN nodes USING (address) WHERE step = 20
