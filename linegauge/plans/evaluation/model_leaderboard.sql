SELECT model_version, row_number() OVER (ORDER BY round(val_auc_pr, 9) DESC, registered_at, model_version) AS place,
       reg_param, elastic_net_param, val_auc_pr, gap_auc_pr,
       val_auc_pr > 0.1 AS above_floor, (gap_auc_pr > 0.05) IS TRUE AS overfitted
FROM model_versions JOIN {{generalization_gap}} USING (model_version)
WHERE val_auc_pr IS NOT NULL
