WITH machine_events AS (FROM {{delayed_label_join}})
FROM {{trailing_features}}
