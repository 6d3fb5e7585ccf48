WITH earlier_inspections AS (FROM inspections WHERE ingestion_timestamp < '2025-01-01'),
earlier_verdicts AS (FROM lab_verdicts WHERE ingestion_timestamp < '2025-01-01')
SELECT *, 0::BIGINT AS dataset_version
FROM (
    WITH inspections AS (FROM earlier_inspections), lab_verdicts AS (FROM earlier_verdicts)
    FROM {{training_set_snapshot}}
)
