-- Per `subject` of the table `samples` and month after 2024, the greatest gap from 2024's distribution.
-- Values with the same `tie_key` count as equal.
WITH months AS (
    SELECT DISTINCT subject, date_trunc('month', timestamp)::DATE AS month_start
    FROM samples
    WHERE year(timestamp) > 2024
),
pooled AS (
    SELECT samples.*, month_start, year(timestamp) = 2024 AS in_baseline
    FROM samples JOIN months USING (subject)
    WHERE in_baseline OR date_trunc('month', timestamp) = month_start
),
gaps AS (
    SELECT *, abs(count(*) FILTER (in_baseline) OVER rising / count(*) FILTER (in_baseline) OVER whole
                  - count(*) FILTER (NOT in_baseline) OVER rising / count(*) FILTER (NOT in_baseline) OVER whole) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY subject, month_start), rising AS (whole ORDER BY tie_key)
)
SELECT subject, month_start,
       count(*) FILTER (in_baseline) AS baseline_rows, count(*) FILTER (NOT in_baseline) AS month_rows,
       avg(value) FILTER (in_baseline) AS baseline_mean, avg(value) FILTER (NOT in_baseline) AS month_mean,
       max(gap) AS ks_distance
FROM gaps
GROUP BY subject, month_start
HAVING baseline_rows > 0
