WITH model_inputs AS (FROM {{training_set_snapshot}}),
scored_units AS MATERIALIZED (FROM {{champion_scores}})
SELECT split, model_version, row_count, defective_rows, auc_roc, auc_pr, accuracy, precision, recall, f1,
       best_threshold, best_f1
FROM {{auc_pr}} NATURAL JOIN {{auc_roc}} NATURAL JOIN {{weighted_metrics}} NATURAL JOIN {{best_threshold}}
