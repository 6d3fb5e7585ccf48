SELECT * EXCLUDE (is_quarantined) FROM {{silver_validate_inspections}} WHERE NOT is_quarantined
