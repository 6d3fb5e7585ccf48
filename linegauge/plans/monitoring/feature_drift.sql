WITH records AS (FROM {{valid_inspections}}),
samples AS (SELECT reading AS subject, timestamp, value, value AS tie_key FROM {{reading_values}} WHERE isfinite(value))
SELECT month_start, subject AS reading, baseline_rows AS baseline_values, month_rows AS month_values,
       baseline_mean, month_mean, ks_distance
FROM {{monthly_distances}}
