-- The recorded figures of the three training set versions, without table names and writing times.
WITH versions (dataset_version, num_rows, data_max_date) AS (
    SELECT 0::BIGINT, count(*), max(timestamp)::DATE FROM {{events_at_first_refresh}} WHERE is_defective IS NOT NULL
    UNION ALL
    SELECT 1, count(*), max(timestamp)::DATE FROM {{events_at_last_refresh}} WHERE is_defective IS NOT NULL
    UNION ALL
    SELECT 2, count(*), max(timestamp)::DATE FROM {{delayed_label_join}} WHERE is_defective IS NOT NULL
)
SELECT *, 32::BIGINT AS num_features, lag(data_max_date) OVER (ORDER BY dataset_version) AS data_previous_max_date,
       'is_defective' AS label_col
FROM versions
