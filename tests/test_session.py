from linegauge.models.logistic import (
    LogisticModel,
    LogisticConfig,
    Term,
    with_probabilities,
)


def test_multi_model_scoring_exceeds_codegen_fallback_threshold(spark):
    feature_names = [f"reading{i}" for i in range(40)]
    df = spark.range(10).selectExpr(
        *(
            f"nullif(rand({seed}), 0) AS {name}"
            for seed, name in enumerate(feature_names)
        )
    )
    models = {
        f"score{i}": LogisticModel(
            tuple(Term(name, 0.0, 1.0, i) for name in feature_names),
            0.0,
            LogisticConfig(),
        )
        for i in range(1, 13)
    }
    plan = with_probabilities(df, models)._jdf.queryExecution().executedPlan()
    codegen_stage = (
        spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(
            plan
        ).head()
    )
    assert (
        codegen_stage._3().maxMethodCodeSize()
        > 8000
        >= int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
    )
