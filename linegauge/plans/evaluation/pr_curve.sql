WITH scores AS (FROM {{judged_scores}})
SELECT model_version, split, score, tp, fp, tp / (tp + fp) AS precision, tp / nullif(defective_rows, 0) AS recall,
       defective_rows / (defective_rows + sound_rows) AS prevalence
FROM {{score_steps}}
