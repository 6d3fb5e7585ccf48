-- The variance filter's figures per slot, without the slots' names.
WITH records AS (FROM {{assemble_features}}),
slots AS (
    SELECT unnest(range(len(features))) AS slot_index, unnest(features) AS value
    FROM {{first_splits}}
    WHERE split = 'train'
),
variances AS (SELECT slot_index, coalesce(var_samp(value), 0) AS sample_variance FROM slots GROUP BY ALL)
SELECT *, sample_variance > 0.01 AS kept,
       if(kept, count(*) FILTER (sample_variance > 0.01) OVER (ORDER BY slot_index) - 1, NULL) AS selected_index
FROM variances
