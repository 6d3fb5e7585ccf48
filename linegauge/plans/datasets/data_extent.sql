SELECT subset AS split, count(timestamp) AS row_count, count(*) FILTER (is_defective = 1) AS defective_rows,
       min(timestamp)::DATE AS first_date, max(timestamp)::DATE AS last_date
FROM unnest(['unused', 'train', 'validation', 'test', 'all']) AS subsets (subset)
LEFT JOIN {{labelled_splits}} AS labelled ON subset IN (labelled.split, 'all')
GROUP BY subset
