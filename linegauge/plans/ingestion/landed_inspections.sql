-- The raw inspections in the landed files, stamped with the time at which their file landed.
SELECT object ->> 'unit_id' AS unit_id,
       object ->> 'timestamp' AS timestamp,
       object ->> 'machine_id' AS machine_id,
       object ->> 'material_batch_id' AS material_batch_id,
       object ->> 'line_id' AS line_id,
       object ->> 'shift' AS shift,
       object ->> 'supplier_id' AS supplier_id,
       try_cast((object -> 'temperature_celsius')::VARCHAR AS DOUBLE) AS temperature_celsius,
       try_cast((object -> 'pressure_bar')::VARCHAR AS DOUBLE) AS pressure_bar,
       try_cast((object -> 'vibration_mm_s')::VARCHAR AS DOUBLE) AS vibration_mm_s,
       try_cast((object -> 'voltage_v')::VARCHAR AS DOUBLE) AS voltage_v,
       try_cast((object -> 'current_ma')::VARCHAR AS DOUBLE) AS current_ma,
       try_cast((object -> 'humidity_pct')::VARCHAR AS DOUBLE) AS humidity_pct,
       try_cast((object -> 'particle_count_m3')::VARCHAR AS DOUBLE) AS particle_count_m3,
       try_cast((object -> 'solder_thickness_um')::VARCHAR AS DOUBLE) AS solder_thickness_um,
       try_cast((object -> 'alignment_error_um')::VARCHAR AS DOUBLE) AS alignment_error_um,
       try_cast((object -> 'optical_density')::VARCHAR AS DOUBLE) AS optical_density,
       try_cast((object -> 'tool_wear_pct')::VARCHAR AS DOUBLE) AS tool_wear_pct,
       try_cast((object -> 'production_speed_pct')::VARCHAR AS DOUBLE) AS production_speed_pct,
       try_cast((object -> 'operator_experience_yrs')::VARCHAR AS DOUBLE) AS operator_experience_yrs,
       try_cast((object -> 'cycle_time_s')::VARCHAR AS DOUBLE) AS cycle_time_s,
       try_cast((object -> 'time_since_maintenance_h')::VARCHAR AS DOUBLE) AS time_since_maintenance_h,
       try_cast((object -> 'spc_xbar')::VARCHAR AS DOUBLE) AS spc_xbar,
       try_cast((object -> 'spc_range')::VARCHAR AS DOUBLE) AS spc_range,
       try_cast((object -> 'cumulative_defect_rate_shift')::VARCHAR AS DOUBLE) AS cumulative_defect_rate_shift,
       landed_at AS ingestion_timestamp,
       file_name AS source_file
FROM {{landed_objects}}
WHERE feed = 'inspections'
