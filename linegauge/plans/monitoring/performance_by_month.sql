-- The month takes the place of the split in the shared definitions of the metrics.
WITH usable AS (
    SELECT *, date_trunc('month', timestamp)::DATE AS split, prob_defective AS score
    FROM scored_units
    WHERE prob_defective BETWEEN 0 AND 1 AND NOT isnan(prob_defective) AND prediction IN (0, 1)
),
scores AS (FROM usable WHERE is_defective IN (0, 1)),
decisions AS (FROM scores)
SELECT model_version, split AS month_start, scored_rows,
       coalesce(row_count, 0) AS labelled_rows, coalesce(defective_rows, 0) AS defective_rows, auc_pr, f1
FROM (SELECT model_version, split, count(*) AS scored_rows FROM usable GROUP BY ALL)
LEFT JOIN {{pr_areas}} USING (model_version, split)
LEFT JOIN (
    SELECT model_version, split, weighted_avg(f1, support) AS f1 FROM {{class_measures}} GROUP BY model_version, split
) USING (model_version, split)
