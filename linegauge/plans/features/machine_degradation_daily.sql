SELECT machine_id, timestamp::DATE AS work_date, count(*) AS feature_rows,
       max(vibration_1h_vs_8h_ratio) AS peak_ratio, avg(vibration_1h_vs_8h_ratio) AS mean_ratio,
       avg(avg_vibration_24h) AS mean_vibration_24h, max(max_vibration_8h) AS peak_vibration,
       max(max_tool_wear_1h) AS peak_tool_wear
FROM {{machine_features}}
GROUP BY ALL
