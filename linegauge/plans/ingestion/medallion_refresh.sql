WITH inspections AS (FROM {{landed_inspections}}),
lab_verdicts AS (FROM {{landed_verdicts}}),
machine_events AS (FROM {{stream_label_join}})
SELECT unit_id, machine_id, timestamp, is_defective,
       date_trunc('millisecond', label_available_date) AS label_available_date,
       features.* EXCLUDE (machine_id, timestamp)
FROM machine_events JOIN {{trailing_features}} AS features USING (machine_id, timestamp)
