-- The precision-recall area of the table `scores`, per model version and split.
WITH points AS (
    SELECT *, tp / (tp + fp) AS height,
           lag(tp / (tp + fp), 1, tp / (tp + fp)) OVER (PARTITION BY model_version, split ORDER BY score DESC) AS before
    FROM {{score_steps}}
)
SELECT model_version, split, defective_rows + sound_rows AS row_count, defective_rows,
       fsum(defective / nullif(defective_rows, 0) * (height + before) / 2) AS auc_pr
FROM points
GROUP BY ALL
