SELECT r.*, f.timestamp AS feature_timestamp, f.* EXCLUDE (machine_id, timestamp)
FROM feature_requests AS r
ASOF LEFT JOIN {{machine_features}} AS f ON r.machine_id = f.machine_id AND r.requested_at >= f.timestamp
