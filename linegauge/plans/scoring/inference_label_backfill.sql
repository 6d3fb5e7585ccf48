WITH features_by_run AS (
    SELECT 1 AS scored_run, *
    FROM (WITH machine_events AS (FROM {{events_at_first_refresh}}) FROM {{trailing_features}})
    UNION ALL SELECT 2, * FROM {{features_at_last_refresh}}
    UNION ALL SELECT 3, * FROM {{machine_features}}
),
model_inputs AS (
    FROM (SELECT *, 2 + sign(year(ingestion_timestamp) - 2024)::BIGINT AS scored_run FROM {{valid_inspections}})
    JOIN features_by_run USING (scored_run, machine_id, timestamp)
),
dated AS (SELECT *, 2 + sign(year(ingestion_timestamp) - 2024)::BIGINT AS verdict_run FROM {{valid_verdicts}})
SELECT s.unit_id, machine_id, timestamp, model_version, prob_defective, prediction, is_defective, label_available_date,
       scored_run, if(verdict_run IS NULL, NULL, greatest(scored_run, verdict_run)) AS labelled_run
FROM {{champion_scores}} AS s
LEFT JOIN dated AS v ON v.unit_id = s.unit_id
    AND label_available_date > timestamp AND label_available_date <= timestamp + INTERVAL 35 DAY
