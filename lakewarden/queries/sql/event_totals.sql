SELECT count(*) AS event_count, count(DISTINCT src_ip) AS source_ips FROM {{dedup_events}}
