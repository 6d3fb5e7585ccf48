SELECT unit_id, machine_id, timestamp, is_defective,
       date_trunc('millisecond', label_available_date) AS label_available_date,
       line_id, shift, material_batch_id, operator_experience_yrs,
       temperature_celsius, pressure_bar, vibration_mm_s, voltage_v, current_ma, humidity_pct, particle_count_m3,
       solder_thickness_um, alignment_error_um, optical_density, cycle_time_s, tool_wear_pct,
       time_since_maintenance_h, production_speed_pct, spc_xbar, spc_range, cumulative_defect_rate_shift
FROM {{delayed_label_join}}
