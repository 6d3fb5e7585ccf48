WITH accepted_inspections AS (FROM {{valid_inspections}} WHERE ingestion_timestamp < '2025-01-01'),
accepted_verdicts AS (FROM {{valid_verdicts}} WHERE ingestion_timestamp < '2025-01-01')
FROM {{matched_verdicts}}
