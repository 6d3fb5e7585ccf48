WITH records AS (FROM scored_units WHERE is_defective IN (0, 1))
FROM {{first_splits}} WHERE split != 'unused'
