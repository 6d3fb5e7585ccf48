-- The raw verdicts in the landed files, stamped with the time at which their file landed.
SELECT object ->> 'unit_id' AS unit_id,
       CASE WHEN json_type(object, 'is_defective') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'is_defective' AS BIGINT) END AS is_defective,
       object ->> 'label_available_date' AS label_available_date,
       landed_at AS ingestion_timestamp,
       file_name AS source_file
FROM {{landed_objects}}
WHERE feed = 'labels'
