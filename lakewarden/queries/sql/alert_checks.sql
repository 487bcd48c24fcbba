WITH alerts AS {{alerts_by_origin}}
FROM {{check_results}}
