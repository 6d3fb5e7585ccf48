WITH decisions AS (FROM {{judged_units}}), classes AS (FROM {{class_measures}})
SELECT model_version, split, if(class = 1, 'defective', 'sound') AS entry, precision, recall, f1, support FROM classes
UNION ALL
SELECT model_version, split, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_version, split
UNION ALL
SELECT model_version, split, 'weighted_avg', precision, recall, f1, row_count FROM {{weighted_metrics}}
