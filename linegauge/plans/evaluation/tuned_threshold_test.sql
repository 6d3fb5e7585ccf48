SELECT *, if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM (
    SELECT model_version, threshold,
           count(*) FILTER (is_defective = 1 AND score > threshold) AS tp,
           count(*) FILTER (is_defective = 0 AND score > threshold) AS fp,
           count(*) FILTER (is_defective = 1 AND score <= threshold) AS fn,
           count(*) FILTER (is_defective = 0 AND score <= threshold) AS tn
    FROM (
        SELECT tested.*, coalesce(best_threshold, 0.5) AS threshold
        FROM (FROM {{judged_scores}} WHERE split = 'test') AS tested
        LEFT JOIN (FROM {{best_threshold}} WHERE split = 'validation') USING (model_version)
    )
    GROUP BY ALL
)
