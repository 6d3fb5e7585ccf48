WITH checked_inspections AS (FROM {{silver_validate_inspections}}),
checked_verdicts AS (SELECT *, label_available_date AS timestamp FROM {{silver_validate_labels}}),
joined AS (FROM {{stream_label_join}})
SELECT 'bronze_inspections' AS table_name, count(*) AS row_count, NULL::BIGINT AS defective_rows,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM checked_inspections
UNION ALL
SELECT 'quarantine_inspections', count(*), NULL, min(timestamp), max(timestamp)
FROM checked_inspections WHERE is_quarantined
UNION ALL
SELECT 'bronze_labels', count(*), count(*) FILTER (is_defective = 1), min(timestamp), max(timestamp)
FROM checked_verdicts
UNION ALL
SELECT 'quarantine_labels', count(*), count(*) FILTER (is_defective = 1), min(timestamp), max(timestamp)
FROM checked_verdicts WHERE is_quarantined
UNION ALL
SELECT unnest(['defect_events', 'defect_spine']), count(*), count(*) FILTER (is_defective = 1),
       min(timestamp), max(timestamp)
FROM joined
UNION ALL
SELECT 'machine_features', count(DISTINCT (machine_id, timestamp)), NULL, min(timestamp), max(timestamp)
FROM joined
