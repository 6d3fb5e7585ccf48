WITH split_rows AS (FROM {{inspection_splits}})
SELECT unit_id, machine_id, timestamp, line_id, shift, line_vector, shift_vector FROM {{indicator_vectors}}
