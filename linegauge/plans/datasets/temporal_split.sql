SELECT unit_id, machine_id, timestamp, is_defective, split,
       if(timestamp > CASE split WHEN 'train' THEN DATE '2022-12-31' WHEN 'validation' THEN DATE '2023-12-31'
                                 ELSE (max(timestamp) OVER ())::DATE END, 'unused', split) AS midnight_split
FROM {{labelled_splits}}
