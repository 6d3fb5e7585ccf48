-- Counts at and above each distinct score of the table `scores`, per model version and split.
SELECT *,
       (sum(defective) OVER falling)::BIGINT AS tp, (sum(sound) OVER falling)::BIGINT AS fp,
       (sum(defective) OVER whole)::BIGINT AS defective_rows, (sum(sound) OVER whole)::BIGINT AS sound_rows
FROM (
    SELECT model_version, split, score,
           count(*) FILTER (is_defective = 1) AS defective, count(*) FILTER (is_defective = 0) AS sound
    FROM scores
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY model_version, split), falling AS (whole ORDER BY score DESC)
