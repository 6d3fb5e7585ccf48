WITH records AS (SELECT * EXCLUDE (missing_count) FROM {{impute}})
SELECT unit_id, machine_id, timestamp,
       coalesce(COLUMNS(* EXCLUDE (unit_id, machine_id, timestamp, split)) / nullif(stddev_samp(
           if(split = 'train', COLUMNS(* EXCLUDE (unit_id, machine_id, timestamp, split)), NULL)) OVER (), 0), 0)
FROM {{first_splits}}
