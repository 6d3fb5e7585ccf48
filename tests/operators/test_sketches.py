import re

from linegauge.functions.sql_text import finite_or_null
from linegauge.operators.quantiles import sketch_quantiles_sql, sketches


def test_values_are_projected_before_sketch_aggregation(spark):
    df = spark.range(6).selectExpr("if(id = 5, double('nan'), id) AS reading")
    sketches_df = sketches(df, {"reading": finite_or_null("reading")})
    assert sketches_df.selectExpr(
        "row_count", "value_count", sketch_quantiles_sql([0.5])
    ).first() == (6, 5, [2.0])
    plan = sketches_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"(Aggregate|Project) .*abs\(", plan) == ["Project"]
