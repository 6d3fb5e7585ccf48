WITH records AS (SELECT *, label_available_date AS time_text FROM lab_verdicts)
SELECT * EXCLUDE (parsed_time) REPLACE (parsed_time AS label_available_date),
       (unit_id IS NOT NULL AND is_defective IN (0, 1) AND parsed_time IS NOT NULL) IS NOT TRUE AS is_quarantined
FROM {{parsed_times}}
