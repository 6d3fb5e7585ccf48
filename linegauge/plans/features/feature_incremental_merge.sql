WITH first_run AS (WITH machine_events AS (FROM {{events_at_first_refresh}}) FROM {{trailing_features}})
SELECT third_run.*,
       CASE third_run.count_units_24h WHEN first_run.count_units_24h THEN 1 WHEN second_run.count_units_24h THEN 2
            ELSE 3 END::BIGINT AS last_changed_run
FROM {{machine_features}} AS third_run
LEFT JOIN {{features_at_last_refresh}} AS second_run USING (machine_id, timestamp)
LEFT JOIN first_run USING (machine_id, timestamp)
