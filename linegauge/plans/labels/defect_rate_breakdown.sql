SELECT dimension, group_value, count(*) AS event_rows, count(is_defective) AS labelled_rows,
       count(*) FILTER (is_defective = 1) AS defective_rows, avg(is_defective) AS defect_rate
FROM {{delayed_label_join}}
UNPIVOT (group_value FOR dimension IN (machine_id, line_id, shift, supplier_id, material_batch_id))
GROUP BY ALL
