FROM {{spine_with_features}} WHERE is_defective IS NOT NULL
