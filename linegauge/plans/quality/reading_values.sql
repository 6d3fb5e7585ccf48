-- One row per row of `records` and reading.
FROM records UNPIVOT INCLUDE NULLS (value FOR reading IN (
    temperature_celsius, pressure_bar, vibration_mm_s, voltage_v, current_ma, humidity_pct, particle_count_m3,
    solder_thickness_um, alignment_error_um, optical_density, tool_wear_pct, production_speed_pct,
    operator_experience_yrs, cycle_time_s, time_since_maintenance_h, spc_xbar, spc_range, cumulative_defect_rate_shift
))
