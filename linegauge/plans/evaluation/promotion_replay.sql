WITH RECURSIVE tested AS (FROM {{judged_scores}} SEMI JOIN model_versions USING (model_version) WHERE split = 'test'),
scores AS (
    FROM tested
    QUALIFY count(DISTINCT model_version) OVER (PARTITION BY unit_id) = count(DISTINCT model_version) OVER ()
),
contenders AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY registered_at, model_version) AS turn, model_version, auc_pr
    FROM model_versions SEMI JOIN tested USING (model_version) LEFT JOIN {{pr_areas}} USING (model_version)
),
replay (round_no, challenger_version, champion_version, challenger_auc_pr, champion_auc_pr, promoted) AS (
    SELECT turn, model_version, NULL::BIGINT, auc_pr, NULL::DOUBLE, true FROM contenders WHERE turn = 1
    UNION ALL
    SELECT turn, model_version, if(promoted, challenger_version, champion_version),
           auc_pr, if(promoted, challenger_auc_pr, champion_auc_pr) AS to_beat,
           (round(auc_pr, 9) > round(to_beat, 9)) IS TRUE
    FROM replay JOIN contenders ON turn = round_no + 1
)
FROM replay
