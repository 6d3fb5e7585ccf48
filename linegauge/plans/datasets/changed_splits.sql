-- Whether each split differs between the last refresh and now, found by comparing the rows themselves.
WITH earlier AS (
    WITH records AS (FROM {{events_at_last_refresh}} WHERE is_defective IS NOT NULL) FROM {{first_splits}}
),
later AS (FROM {{labelled_splits}}),
differences AS ((FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier))
SELECT name AS split,
       (SELECT count(*) FROM earlier WHERE earlier.split = name) AS old_rows,
       (SELECT count(*) FROM later WHERE later.split = name) AS new_rows,
       EXISTS (FROM differences WHERE differences.split = name) AS changed
FROM unnest(['train', 'validation', 'test']) AS splits (name)
