WITH decisions AS (FROM {{judged_units}})
SELECT model_version, split, sum(support)::BIGINT AS row_count, sum(correct) / sum(support) AS accuracy,
       weighted_avg(precision, support) AS precision, weighted_avg(recall, support) AS recall,
       weighted_avg(f1, support) AS f1
FROM {{class_measures}}
GROUP BY model_version, split
