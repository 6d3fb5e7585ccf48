SELECT model_version, split, verdict::BIGINT AS is_defective, decision::BIGINT AS prediction,
       count(*) FILTER (cells.is_defective = verdict AND cells.prediction = decision) AS row_count,
       100 * row_count / nullif(count(*) FILTER (cells.is_defective = verdict), 0) AS row_pct
FROM (
    SELECT *, unnest([0, 0, 1, 1]) AS verdict, unnest([0, 1, 0, 1]) AS decision
    FROM {{judged_units}}
    WHERE prediction IN (0, 1)
) AS cells
GROUP BY model_version, split, verdict, decision
