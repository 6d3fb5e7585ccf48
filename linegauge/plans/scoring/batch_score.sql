WITH model_inputs AS (FROM {{valid_inspections}} JOIN {{machine_features}} USING (machine_id, timestamp))
SELECT unit_id, machine_id, timestamp, model_version, prob_defective, prediction FROM {{champion_scores}}
