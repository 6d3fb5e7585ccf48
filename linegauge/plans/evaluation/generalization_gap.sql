SELECT model_version,
       max(auc_pr) FILTER (split = 'train') AS train_auc_pr,
       max(auc_pr) FILTER (split = 'validation') AS val_auc_pr,
       train_auc_pr - val_auc_pr AS gap_auc_pr,
       max(auc_roc) FILTER (split = 'train') AS train_auc_roc,
       max(auc_roc) FILTER (split = 'validation') AS val_auc_roc,
       train_auc_roc - val_auc_roc AS gap_auc_roc
FROM {{auc_pr}} JOIN {{auc_roc}} USING (model_version, split)
WHERE split != 'test'
GROUP BY model_version
