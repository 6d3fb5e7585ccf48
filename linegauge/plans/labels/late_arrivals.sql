SELECT 'inspections' AS feed, ingestion_timestamp::DATE AS ingestion_date, count(*) AS late_rows
FROM (FROM {{valid_inspections}} EXCEPT ALL FROM {{on_time_inspections}})
GROUP BY ALL
UNION ALL
SELECT 'labels', ingestion_timestamp::DATE, count(*)
FROM (FROM {{valid_verdicts}} EXCEPT ALL FROM {{on_time_verdicts}})
GROUP BY ALL
