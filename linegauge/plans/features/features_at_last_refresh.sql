WITH machine_events AS (FROM {{events_at_last_refresh}})
FROM {{trailing_features}}
