SELECT unit_id, machine_id, timestamp, is_defective,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_defective)) AS class_weight
FROM {{labelled_splits}}
WHERE split = 'train'
