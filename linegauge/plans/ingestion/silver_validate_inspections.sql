WITH records AS (SELECT *, timestamp AS time_text FROM inspections)
SELECT * EXCLUDE (parsed_time) REPLACE (parsed_time AS timestamp),
       (unit_id IS NOT NULL AND parsed_time IS NOT NULL AND material_batch_id IS NOT NULL
        AND machine_id LIKE 'MCH_%'
        AND line_id IN ('LINE_A', 'LINE_B', 'LINE_C', 'LINE_D')
        AND shift IN ('morning', 'afternoon', 'night')
        AND supplier_id IN ('SUP_ALPHA', 'SUP_BETA', 'SUP_GAMMA', 'SUP_DELTA')
        AND temperature_celsius BETWEEN 220 AND 310
        AND pressure_bar BETWEEN 2 AND 8
        AND vibration_mm_s BETWEEN 0.5 AND 15
        AND voltage_v BETWEEN 3 AND 3.6
        AND current_ma BETWEEN 60 AND 220
        AND humidity_pct BETWEEN 20 AND 80
        AND particle_count_m3 BETWEEN 100 AND 8000
        AND solder_thickness_um BETWEEN 60 AND 220
        AND alignment_error_um BETWEEN 0.1 AND 50
        AND optical_density BETWEEN 0 AND 1
        AND tool_wear_pct BETWEEN 0 AND 100
        AND production_speed_pct BETWEEN 60 AND 130) IS NOT TRUE AS is_quarantined
FROM {{parsed_times}}
