WITH scores AS (FROM {{judged_scores}})
SELECT model_version, split, score, fp / nullif(sound_rows, 0) AS fpr, tp / nullif(defective_rows, 0) AS tpr
FROM {{score_steps}}
