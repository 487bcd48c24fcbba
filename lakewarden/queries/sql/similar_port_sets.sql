-- Every qualifying pair, of which the similarity search may miss a few.
WITH ports AS (
    SELECT *, count(*) OVER (PARTITION BY src_ip) AS set_size
    FROM (SELECT DISTINCT src_ip, dst_port FROM security_events WHERE source = 'firewall' AND dst_port IS NOT NULL)
    QUALIFY set_size >= 20
)
SELECT a.src_ip AS ip_a, b.src_ip AS ip_b, count(*) AS shared_ports,
    count(*) / (a.set_size + b.set_size - count(*)) AS jaccard
FROM ports AS a JOIN ports AS b ON a.dst_port = b.dst_port AND a.src_ip < b.src_ip
GROUP BY ip_a, ip_b, a.set_size, b.set_size
HAVING jaccard >= 0.7
