WITH split_rows AS (FROM {{inspection_splits}})
SELECT column_name, category, category_index, train_rows, all_rows FROM {{category_numbers}}
