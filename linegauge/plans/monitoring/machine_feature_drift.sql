WITH samples AS (
    SELECT *, coalesce(TRY_CAST(round(value, 13) AS FLOAT)::DOUBLE, value) AS tie_key
    FROM (SELECT timestamp, COLUMNS(* EXCLUDE (machine_id, timestamp))::DOUBLE FROM {{machine_features}})
    UNPIVOT (value FOR subject IN (COLUMNS(* EXCLUDE (timestamp))))
)
SELECT month_start, subject AS feature, baseline_rows AS baseline_values, month_rows AS month_values,
       baseline_mean, month_mean, ks_distance
FROM {{monthly_distances}}
