-- Feeds only grow, so a row's features differ exactly when its longest frame has gained events.
WITH earlier AS (FROM {{features_at_last_refresh}}), later AS (FROM {{machine_features}})
SELECT machine_id, timestamp, if(earlier.count_units_24h IS NULL, 'insert', 'update_after') AS change_type,
       later.* EXCLUDE (machine_id, timestamp)
FROM later LEFT JOIN earlier USING (machine_id, timestamp)
WHERE earlier.count_units_24h IS DISTINCT FROM later.count_units_24h
UNION ALL
SELECT machine_id, timestamp, if(later.count_units_24h IS NULL, 'delete', 'update_before'),
       earlier.* EXCLUDE (machine_id, timestamp)
FROM earlier LEFT JOIN later USING (machine_id, timestamp)
WHERE earlier.count_units_24h IS DISTINCT FROM later.count_units_24h
