SELECT * EXCLUDE (is_quarantined) FROM {{silver_validate_labels}} WHERE NOT is_quarantined
