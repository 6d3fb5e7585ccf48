WITH records AS (FROM {{delayed_label_join}} WHERE is_defective IS NOT NULL)
FROM {{first_splits}}
