SELECT (SELECT count(*) FROM inspections) AS raw_rows,
       (SELECT count(*) FROM {{valid_inspections}}) AS clean_rows,
       (SELECT count(*) FROM {{delayed_label_join}}) AS spine_rows,
       (SELECT count(*) FROM {{machine_features}}) AS feature_rows,
       count(*) AS joined_rows,
       count(*) - count(count_units_1h) AS rows_without_features,
       count(is_defective) AS labelled_rows,
       count(*) = (SELECT count(*) FROM {{delayed_label_join}}) AS counts_match
FROM {{spine_with_features}}
