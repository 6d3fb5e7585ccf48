-- Every row of both feeds with a map from each rule of its feed to whether the row passes it.
SELECT 'inspections' AS feed, unit_id, timestamp AS event_time, machine_id, supplier_id,
       ingestion_timestamp, source_file,
       MAP {
           'valid_unit_id': unit_id IS NOT NULL,
           'valid_timestamp': timestamp IS NOT NULL,
           'valid_machine_id': machine_id IS NOT NULL,
           'valid_material_batch_id': material_batch_id IS NOT NULL,
           'valid_temperature': temperature_celsius BETWEEN 220 AND 310,
           'valid_pressure': pressure_bar BETWEEN 2 AND 8,
           'valid_vibration': vibration_mm_s BETWEEN 0.5 AND 15,
           'valid_voltage': voltage_v BETWEEN 3 AND 3.6,
           'valid_current': current_ma BETWEEN 60 AND 220,
           'valid_humidity': humidity_pct BETWEEN 20 AND 80,
           'valid_particle_count': particle_count_m3 BETWEEN 100 AND 8000,
           'valid_solder_thickness': solder_thickness_um BETWEEN 60 AND 220,
           'valid_alignment_error': alignment_error_um BETWEEN 0.1 AND 50,
           'valid_optical_density': optical_density BETWEEN 0 AND 1,
           'valid_tool_wear': tool_wear_pct BETWEEN 0 AND 100,
           'valid_production_speed': production_speed_pct BETWEEN 60 AND 130,
           'valid_shift': shift IN ('morning', 'afternoon', 'night'),
           'valid_supplier_id': supplier_id IN ('SUP_ALPHA', 'SUP_BETA', 'SUP_GAMMA', 'SUP_DELTA'),
           'valid_line_id': line_id IN ('LINE_A', 'LINE_B', 'LINE_C', 'LINE_D'),
           'valid_machine_format': machine_id LIKE 'MCH_%'
       } AS results
FROM {{silver_validate_inspections}}
UNION ALL
SELECT 'labels', unit_id, label_available_date, NULL, NULL, ingestion_timestamp, source_file,
       MAP {
           'valid_lbl_unit_id': unit_id IS NOT NULL,
           'valid_defect_flag': is_defective IN (0, 1),
           'valid_lbl_date': label_available_date IS NOT NULL
       }
FROM {{silver_validate_labels}}
