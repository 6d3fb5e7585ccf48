WITH fields AS (
    SELECT feed, field.key AS field_name, nullif(field.type, 'NULL') AS kind
    FROM {{landed_objects}} AS lines, json_each(lines.object) AS field
)
SELECT feed, field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS data_type
FROM fields
GROUP BY ALL
