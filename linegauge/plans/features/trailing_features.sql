-- The feature rows of the table `machine_events`.
SELECT DISTINCT ON (machine_id, timestamp)
       machine_id, timestamp,
       count(*) OVER last_hour AS count_units_1h,
       avg(vibration_mm_s) OVER last_hour AS avg_vibration_1h,
       max(tool_wear_pct) OVER last_hour AS max_tool_wear_1h,
       count(*) OVER last_shift AS count_units_8h,
       avg(vibration_mm_s) OVER last_shift AS avg_vibration_8h,
       max(vibration_mm_s) OVER last_shift AS max_vibration_8h,
       avg(temperature_celsius) OVER last_shift AS avg_temperature_8h,
       stddev_samp(if(isfinite(cycle_time_s), cycle_time_s, NULL)) OVER last_shift AS stddev_cycle_time_8h,
       count(*) OVER last_day AS count_units_24h,
       avg(vibration_mm_s) OVER last_day AS avg_vibration_24h,
       coalesce(avg_vibration_1h / (avg_vibration_8h + 1e-6), 1) AS vibration_1h_vs_8h_ratio
FROM (SELECT *, date_trunc('millisecond', timestamp) AS tick FROM machine_events)
WINDOW by_machine AS (PARTITION BY machine_id ORDER BY tick),
       last_hour AS (by_machine RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING),
       last_shift AS (by_machine RANGE BETWEEN INTERVAL 8 HOURS PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING),
       last_day AS (by_machine RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING)
