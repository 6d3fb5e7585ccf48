WITH checked AS (
    SELECT 'inspections' AS feed, source_file, timestamp AS event_time, ingestion_timestamp, is_quarantined
    FROM {{silver_validate_inspections}}
    UNION ALL
    SELECT 'labels', source_file, label_available_date, ingestion_timestamp, is_quarantined
    FROM {{silver_validate_labels}}
)
SELECT feed, source_file, count(*) AS row_count, count(*) FILTER (is_quarantined) AS quarantined_rows,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       max(ingestion_timestamp) AS last_ingested
FROM checked
GROUP BY ALL
