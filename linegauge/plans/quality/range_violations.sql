WITH ranges (reading, low, high) AS (VALUES
    ('temperature_celsius', 220, 310),
    ('pressure_bar', 2, 8),
    ('vibration_mm_s', 0.5, 15),
    ('voltage_v', 3, 3.6),
    ('current_ma', 60, 220),
    ('humidity_pct', 20, 80),
    ('particle_count_m3', 100, 8000),
    ('solder_thickness_um', 60, 220),
    ('alignment_error_um', 0.1, 50),
    ('optical_density', 0, 1),
    ('tool_wear_pct', 0, 100),
    ('production_speed_pct', 60, 130)
)
SELECT reading,
       count(*) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER (isnan(value)) AS nan_rows,
       count(*) FILTER (value < low) AS below_rows,
       count(*) FILTER (value > high AND NOT isnan(value)) AS above_rows,
       count(*) FILTER (value BETWEEN low AND high) AS in_range_rows,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM (WITH records AS (FROM inspections) FROM {{reading_values}}) JOIN ranges USING (reading)
GROUP BY reading
