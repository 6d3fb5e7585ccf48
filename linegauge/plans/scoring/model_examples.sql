WITH model_inputs AS (FROM {{training_set_splits}} WHERE split = 'train')
SELECT row_number() OVER (ORDER BY timestamp, unit_id, machine_id, is_defective, prob_defective) AS place,
       unit_id, machine_id, timestamp, is_defective, prob_defective, prediction
FROM {{champion_scores}}
QUALIFY place <= 5
