SELECT row_number() OVER (ORDER BY abs(coefficient) DESC, feature) AS place, model_version, feature, coefficient,
       if(coefficient > 0, 'defective', 'sound') AS direction
FROM model_terms JOIN model_versions USING (model_version)
WHERE model_alias = 'champion'
QUALIFY place <= 30
