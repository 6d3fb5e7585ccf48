WITH checks (column_name, value, passed, ingestion_timestamp) AS (
    SELECT 'shift', shift, shift IN ('morning', 'afternoon', 'night'), ingestion_timestamp FROM inspections
    UNION ALL
    SELECT 'supplier_id', supplier_id, supplier_id IN ('SUP_ALPHA', 'SUP_BETA', 'SUP_GAMMA', 'SUP_DELTA'),
           ingestion_timestamp
    FROM inspections
    UNION ALL
    SELECT 'line_id', line_id, line_id IN ('LINE_A', 'LINE_B', 'LINE_C', 'LINE_D'), ingestion_timestamp FROM inspections
    UNION ALL
    SELECT 'machine_id', machine_id, machine_id LIKE 'MCH_%', ingestion_timestamp FROM inspections
    UNION ALL
    SELECT 'is_defective', is_defective::VARCHAR, is_defective IN (0, 1), ingestion_timestamp FROM lab_verdicts
)
SELECT column_name, value AS bad_value, count(*) AS row_count,
       min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM checks
WHERE passed IS NOT TRUE
GROUP BY ALL
