SELECT *, 'port_scan' AS alert_type, if(distinct_ports >= 40, 'high', 'medium') AS severity
FROM {{port_probe_windows}}
WHERE distinct_ports >= 20
