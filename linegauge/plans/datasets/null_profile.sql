SELECT feature, null_rows, row_count
FROM (
    SELECT count(*) AS row_count, count(*) - count(COLUMNS(* EXCLUDE (unit_id, machine_id, timestamp, is_defective)))
    FROM {{spine_with_features}}
) UNPIVOT (null_rows FOR feature IN (COLUMNS(* EXCLUDE (row_count))))
