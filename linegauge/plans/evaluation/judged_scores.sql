SELECT model_version, split, unit_id, is_defective, prob_defective AS score
FROM {{judged_units}}
-- Parquet statistics leave NaN out, so DuckDB may skip a range test that NaN would fail.
WHERE prob_defective BETWEEN 0 AND 1 AND NOT isnan(prob_defective)
