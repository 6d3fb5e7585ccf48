WITH samples AS (
    SELECT model_version AS subject, timestamp, prob_defective AS value, value AS tie_key, prediction
    FROM scored_units
    WHERE prob_defective BETWEEN 0 AND 1 AND NOT isnan(prob_defective) AND prediction IN (0, 1)
)
SELECT subject AS model_version, month_start, baseline_rows, month_rows,
       baseline_mean AS baseline_mean_probability, month_mean AS month_mean_probability,
       (SELECT avg(prediction) FROM samples
        WHERE subject = d.subject AND year(timestamp) = 2024) AS baseline_flagged_rate,
       (SELECT avg(prediction) FROM samples
        WHERE subject = d.subject AND date_trunc('month', timestamp) = d.month_start) AS month_flagged_rate,
       ks_distance
FROM {{monthly_distances}} AS d
