SELECT *, 'brute_force' AS alert_type, if(failed_attempts >= 30, 'critical', 'high') AS severity
FROM {{failed_login_windows}}
WHERE failed_attempts >= 10
