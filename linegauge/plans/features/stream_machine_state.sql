WITH machine_events AS (FROM {{valid_inspections}})
SELECT DISTINCT ON (machine_id) * FROM {{trailing_features}} ORDER BY timestamp DESC
