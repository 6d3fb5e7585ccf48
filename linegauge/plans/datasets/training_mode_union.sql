WITH modes (training_mode, splits) AS (
    VALUES ('train', ['train']),
           ('train_val', ['train', 'validation']),
           ('train_val_test', ['train', 'validation', 'test'])
)
SELECT training_mode, count(timestamp) AS row_count,
       count(*) FILTER (is_defective = 1) AS defective_rows,
       count(*) FILTER (is_defective = 0) AS sound_rows,
       if(defective_rows = 0, 1, row_count / (2 * defective_rows)) AS defective_weight,
       if(sound_rows = 0, 1, row_count / (2 * sound_rows)) AS sound_weight,
       max(timestamp) AS last_time
FROM modes LEFT JOIN {{labelled_splits}} ON list_contains(splits, split)
GROUP BY training_mode
