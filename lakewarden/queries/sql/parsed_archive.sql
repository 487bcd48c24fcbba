WITH raw AS (FROM raw_archive)
FROM {{parsed_raw_text}}
