-- Each row of `model_inputs` with the champion's probability and decision.
WITH champion AS (
    SELECT model_version, intercept, threshold,
           list({'feature': feature, 'fill': fill_value, 'scale': scale, 'weight': coefficient} ORDER BY feature)
               AS terms
    FROM model_versions JOIN model_terms USING (model_version)
    WHERE model_alias = 'champion'
    GROUP BY ALL
),
fields AS (SELECT *, to_json(model_inputs)::MAP(VARCHAR, VARCHAR) AS field FROM model_inputs)
SELECT fields.* EXCLUDE (field), model_version,
       1 / (1 + exp(-intercept - list_sum([
           term.weight / term.scale * CASE
               WHEN contains(term.feature, '=')
                   THEN (field[split_part(term.feature, '=', 1)]
                         IS NOT DISTINCT FROM split_part(term.feature, '=', 2))::DOUBLE
               WHEN isfinite(field[term.feature]::DOUBLE) THEN field[term.feature]::DOUBLE
               ELSE term.fill END
           FOR term IN terms]))) AS prob_defective,
       (prob_defective > threshold)::BIGINT AS prediction
FROM fields, champion
