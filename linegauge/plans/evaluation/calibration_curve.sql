SELECT model_version, split, list_min([bin FOR bin IN range(1, 11) IF score <= bin / 10]) AS bin_no,
       count(*) AS row_count, avg(score) AS mean_probability, avg(is_defective) AS defect_rate
FROM {{judged_scores}}
GROUP BY ALL
