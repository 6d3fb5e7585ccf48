SELECT unit_id, machine_id, timestamp, source_file
FROM {{stream_label_join}}
WHERE is_defective IS NULL
  AND timestamp + INTERVAL 35 DAYS < (SELECT max(timestamp) - INTERVAL 35 DAYS FROM {{on_time_inspections}})
  AND timestamp + INTERVAL 35 DAYS < (SELECT max(label_available_date) - INTERVAL 1 DAY FROM {{on_time_verdicts}})
