WITH days AS (
    SELECT 0::BIGINT AS version, timestamp::DATE AS day FROM {{events_at_last_refresh}} WHERE is_defective IS NOT NULL
    UNION ALL
    SELECT 1, timestamp::DATE FROM {{delayed_label_join}} WHERE is_defective IS NOT NULL
),
latest AS (SELECT max(day) FILTER (version = 0) AS earlier, max(day) FILTER (version = 1) AS later FROM days),
ends (dataset_version, train_end, validation_end, test_end) AS (
    SELECT 0::BIGINT, DATE '2022-12-31', DATE '2023-12-31', earlier FROM latest
    UNION ALL
    SELECT 1, (earlier - INTERVAL 12 MONTHS)::DATE, earlier, later FROM latest
),
bounds AS (
    SELECT dataset_version,
           unnest(['train', 'validation', 'test']) AS split,
           unnest([(train_end - INTERVAL 36 MONTHS)::DATE, train_end + 1, validation_end + 1]) AS start_date,
           unnest([train_end, validation_end, test_end]) AS end_date
    FROM ends
)
SELECT bounds.*, count(day) AS row_count
FROM bounds LEFT JOIN days ON version = dataset_version AND day BETWEEN start_date AND end_date
GROUP BY ALL
