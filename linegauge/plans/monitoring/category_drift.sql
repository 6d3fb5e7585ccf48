WITH samples AS (FROM {{valid_inspections}} UNPIVOT (value FOR column_name IN (line_id, shift, supplier_id))),
months AS (
    SELECT DISTINCT column_name, date_trunc('month', timestamp)::DATE AS month_start
    FROM samples
    WHERE year(timestamp) > 2024
),
counts AS (
    SELECT month_start, column_name, value,
           count(*) FILTER (year(timestamp) = 2024) AS in_baseline,
           count(*) FILTER (date_trunc('month', timestamp) = month_start) AS in_month
    FROM samples JOIN months USING (column_name)
    GROUP BY ALL
),
sized AS (
    SELECT *, (sum(in_baseline) OVER whole)::BIGINT AS baseline_rows, (sum(in_month) OVER whole)::BIGINT AS month_rows
    FROM counts
    WINDOW whole AS (PARTITION BY month_start, column_name)
)
SELECT month_start, column_name, baseline_rows, month_rows,
       sum(abs(in_month / month_rows - in_baseline / baseline_rows)) / 2 AS tv_distance,
       first(value ORDER BY in_baseline * month_rows - in_month * baseline_rows, value) FILTER (in_month > 0)
           AS rising_value
FROM sized
WHERE baseline_rows > 0
GROUP BY ALL
