WITH accepted_inspections AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {{valid_inspections}}),
accepted_verdicts AS (FROM {{valid_verdicts}}),
arrivals AS (SELECT ingestion_timestamp FROM inspections UNION ALL SELECT ingestion_timestamp FROM lab_verdicts),
per_inspection AS (
    SELECT timestamp, count(is_defective) AS verdicts, count(DISTINCT is_defective) AS opinions,
           timestamp + INTERVAL 35 DAYS >= (SELECT max(ingestion_timestamp) FROM arrivals) AS still_due
    FROM {{matched_verdicts}}
    GROUP BY row_no, timestamp
)
SELECT date_trunc('month', timestamp)::DATE AS month_start,
       count(*) AS inspection_rows,
       count(*) FILTER (verdicts > 0) AS labelled_rows,
       count(*) FILTER (verdicts > 1) AS multi_verdict_rows,
       count(*) FILTER (opinions > 1) AS conflicting_rows,
       count(*) FILTER (verdicts = 0 AND still_due) AS waiting_rows,
       count(*) FILTER (verdicts = 0 AND NOT still_due) AS expired_rows
FROM per_inspection
GROUP BY ALL
