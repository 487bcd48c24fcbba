SELECT count(rejection_reason) AS quarantined FROM {{parsed_archive}}
