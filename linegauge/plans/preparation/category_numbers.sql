-- The number of each line and shift of `split_rows`.
WITH counts AS (
    SELECT column_name, category, count(*) FILTER (split = 'train') AS train_rows, count(*) AS all_rows
    FROM split_rows UNPIVOT (category FOR column_name IN (line_id, shift))
    GROUP BY ALL
)
SELECT *, count(*) FILTER (train_rows > 0) OVER (PARTITION BY column_name) AS unseen_index,
       if(train_rows = 0, unseen_index,
          row_number() OVER (PARTITION BY column_name ORDER BY train_rows DESC, category) - 1) AS category_index
FROM counts
