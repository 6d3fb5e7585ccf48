SELECT spine.* EXCLUDE (label_available_date), features.* EXCLUDE (machine_id, timestamp)
FROM {{stream_spine}} AS spine
ASOF LEFT JOIN {{machine_features}} AS features
    ON spine.machine_id = features.machine_id AND spine.timestamp >= features.timestamp
