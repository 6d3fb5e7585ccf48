WITH model_inputs AS (FROM {{spine_with_features}}),
scored_units AS MATERIALIZED (FROM {{champion_scores}})
FROM {{performance_by_month}}
