SELECT date_trunc('hour', event_ts) AS hour_start, src_ip, dst_port, count(DISTINCT dst_ip) AS targets,
    count(*) AS connection_attempts,
    list_sort(list_distinct(list(if(outcome = 'allow', dst_ip, NULL)))) AS reached_hosts
FROM {{addressed_connections}}
GROUP BY ALL
HAVING targets >= 20
