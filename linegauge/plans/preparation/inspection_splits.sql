WITH records AS (FROM {{valid_inspections}})
FROM {{first_splits}}
