WITH published AS (
    SELECT * RENAME (timestamp AS feature_timestamp)
    FROM (SELECT DISTINCT ON (machine_id) * FROM {{features_at_last_refresh}} ORDER BY timestamp DESC)
),
model_inputs AS (
    FROM {{valid_inspections}} LEFT JOIN published USING (machine_id) WHERE ingestion_timestamp >= '2025-01-01'
)
SELECT unit_id, machine_id, timestamp, feature_timestamp, model_version, prob_defective, prediction
FROM {{champion_scores}}
