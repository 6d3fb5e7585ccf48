WITH split_rows AS (FROM {{training_set_splits}}),
parts AS (
    SELECT {'unit_id': unit_id, 'machine_id': machine_id, 'timestamp': timestamp, 'is_defective': is_defective} AS keys,
           [count_units_1h, count_units_8h, count_units_24h]::DOUBLE[] || line_vector || shift_vector AS rest,
           * EXCLUDE (unit_id, machine_id, timestamp, is_defective, line_id, shift, material_batch_id,
                      count_units_1h, count_units_8h, count_units_24h, line_vector, shift_vector)
    FROM {{indicator_vectors}}
),
finite AS (
    SELECT keys, rest, split,
           if(isfinite(COLUMNS(* EXCLUDE (keys, rest, split))), COLUMNS(* EXCLUDE (keys, rest, split)), NULL)
    FROM parts
),
filled AS (
    SELECT keys, rest,
           coalesce(COLUMNS(* EXCLUDE (keys, rest, split)),
                    quantile_disc(if(split = 'train', COLUMNS(* EXCLUDE (keys, rest, split)), NULL), 0.5) OVER ())
    FROM finite
)
SELECT keys.*, [*COLUMNS(* EXCLUDE (keys, rest))] || rest AS features FROM filled
