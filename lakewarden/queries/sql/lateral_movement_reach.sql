-- A chain that returns to an address gains nothing, so only those without a repeat are followed.
WITH RECURSIVE chains(address, reached_at, visited) AS (
    SELECT src_ip, min(window_start), [src_ip]
    FROM bruteforce_history
    WHERE severity = 'critical' AND src_ip IS NOT NULL AND window_start IS NOT NULL
    GROUP BY src_ip
    UNION
    SELECT dst_ip, min(event_ts), list_append(visited, dst_ip)
    FROM chains JOIN {{addressed_connections}} ON src_ip = address AND event_ts >= reached_at
    WHERE outcome = 'allow' AND dst_port IN (22, 445, 3389) AND NOT list_contains(visited, dst_ip)
    GROUP BY dst_ip, visited
)
SELECT address, min(reached_at) AS reached_at, (min(len(visited)) - 1)::INT AS hops FROM chains GROUP BY address
