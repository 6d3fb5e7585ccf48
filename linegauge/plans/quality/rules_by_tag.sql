WITH trials AS (
    SELECT *, MAP {
        'trial_cycle_time': cycle_time_s > 0 AND cycle_time_s <= 300,
        'trial_unit_scanned': unit_id NOT IN ('', 'NOREAD'),
        'trial_batch_length': length(material_batch_id) BETWEEN 1 AND 40,
        'trial_maintenance': tool_wear_pct < 90 OR time_since_maintenance_h < 550
    } AS results
    FROM {{silver_validate_inspections}}
)
SELECT unnest([rule.key FOR rule IN map_entries(results) IF rule.value IS NOT TRUE]) AS rule_name,
       unit_id, machine_id, timestamp, source_file
FROM trials
