WITH readings AS (
    SELECT * EXCLUDE (material_batch_id, line_id, shift, supplier_id, ingestion_timestamp, source_file)
    FROM {{inspection_splits}}
),
finite AS (
    SELECT {'unit_id': unit_id, 'machine_id': machine_id, 'timestamp': timestamp} AS keys, split,
           if(isfinite(COLUMNS(* EXCLUDE (unit_id, machine_id, timestamp, split))),
              COLUMNS(* EXCLUDE (unit_id, machine_id, timestamp, split)), NULL)
    FROM readings
)
SELECT keys.*,
       coalesce(COLUMNS(* EXCLUDE (keys, split)),
                quantile_disc(if(split = 'train', COLUMNS(* EXCLUDE (keys, split)), NULL), 0.5) OVER ()),
       (18 - list_count([*COLUMNS(* EXCLUDE (keys, split))]))::BIGINT AS missing_count
FROM finite
