SELECT * EXCLUDE (origin) FROM {{alerts_by_origin}}
