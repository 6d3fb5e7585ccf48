WITH valid AS (FROM {{valid_inspections}}),
outcomes AS (
    SELECT ingestion_timestamp,
           CASE WHEN v.is_quarantined THEN 'invalid'
                WHEN EXISTS (FROM valid WHERE unit_id = v.unit_id AND timestamp < v.label_available_date
                             AND v.label_available_date <= timestamp + INTERVAL 35 DAYS) THEN 'matched'
                WHEN EXISTS (FROM valid WHERE unit_id = v.unit_id
                             AND v.label_available_date > timestamp + INTERVAL 35 DAYS) THEN 'too_late'
                WHEN EXISTS (FROM valid WHERE unit_id = v.unit_id) THEN 'too_early'
                WHEN EXISTS (FROM inspections WHERE unit_id = v.unit_id) THEN 'inspection_quarantined'
                ELSE 'unknown_unit' END AS outcome
    FROM {{silver_validate_labels}} AS v
)
SELECT date_trunc('month', ingestion_timestamp)::DATE AS month_start, outcome, count(*) AS verdict_rows
FROM outcomes
GROUP BY ALL
