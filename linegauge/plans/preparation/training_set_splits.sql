WITH records AS (FROM {{training_set_snapshot}})
FROM {{first_splits}}
