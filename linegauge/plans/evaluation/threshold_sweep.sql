SELECT *, if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM (
    SELECT model_version, split, threshold_pct,
           count(*) FILTER (is_defective = 1 AND score >= threshold_pct / 100) AS tp,
           count(*) FILTER (is_defective = 0 AND score >= threshold_pct / 100) AS fp,
           count(*) FILTER (is_defective = 1 AND score < threshold_pct / 100) AS fn
    FROM (SELECT *, unnest(range(1, 100)) AS threshold_pct FROM {{judged_scores}})
    GROUP BY ALL
)
