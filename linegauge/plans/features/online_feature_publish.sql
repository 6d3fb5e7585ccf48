SELECT later.*, if(earlier.count_units_24h = later.count_units_24h, 1, 2)::BIGINT AS publish_no
FROM (SELECT DISTINCT ON (machine_id) * FROM {{machine_features}} ORDER BY timestamp DESC) AS later
LEFT JOIN {{features_at_last_refresh}} AS earlier USING (machine_id, timestamp)
