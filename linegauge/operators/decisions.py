"""Binary classification metrics and decision threshold selection.

The input has a `label` of 0 or 1, and a `prediction` of 0 or 1 or a `score` from 0 to 1. Rows are
pre-aggregated to a few counts per group before any shuffle, and all metrics derive from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.functions.numbers import floor_step_index
from linegauge.functions.sql_text import text_literal

_METRICS = ("precision", "recall", "f1")


def _class_metrics_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
    """Build SQL for one class's precision, recall and F1. Each is 0 if its denominator is zero."""
    return {
        "precision": f"coalesce(try_divide({tp}, {tp} + {fp}), 0)",
        "recall": f"coalesce(try_divide({tp}, {tp} + {fn}), 0)",
        "f1": f"coalesce(try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn}), 0)",
    }


_POSITIVE_METRICS = _class_metrics_sql("tp", "fp", "fn")
_NEGATIVE_METRICS = _class_metrics_sql("tn", "fn", "fp")
_ROW_COUNT_SQL = "(tp + fp + fn + tn)"
_MACRO_METRICS = {
    name: f"({_POSITIVE_METRICS[name]} + {_NEGATIVE_METRICS[name]}) / 2"
    for name in _METRICS
}
_WEIGHTED_METRICS = {
    name: f"try_divide({_POSITIVE_METRICS[name]} * (tp + fn) + {_NEGATIVE_METRICS[name]} * (tn + fp), {_ROW_COUNT_SQL})"
    for name in _METRICS
}


def _alias_expressions(metrics: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in metrics.items()]


def confusion_counts(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` per group, plus the `unlabelled` rows that have no valid label."""
    return predictions_df.groupBy(*by).agg(
        F.expr("count_if(label = 1 AND prediction = 1) AS tp"),
        F.expr("count_if(label = 0 AND prediction = 1) AS fp"),
        F.expr("count_if(label = 1 AND prediction = 0) AS fn"),
        F.expr("count_if(label = 0 AND prediction = 0) AS tn"),
        F.expr("count_if((label IN (0, 1)) IS NOT TRUE) AS unlabelled"),
    )


def with_positive_class_metrics(counts_df: DataFrame) -> DataFrame:
    """Add the positive class's `precision`, `recall` and `f1` to confusion counts."""
    return counts_df.selectExpr("*", *_alias_expressions(_POSITIVE_METRICS))


def with_weighted_metrics(counts_df: DataFrame) -> DataFrame:
    """Add `row_count`, `accuracy` and support-weighted `precision`, `recall` and `f1`."""
    return counts_df.selectExpr(
        "*",
        f"{_ROW_COUNT_SQL} AS row_count",
        f"try_divide(tp + tn, {_ROW_COUNT_SQL}) AS accuracy",
        *_alias_expressions(_WEIGHTED_METRICS),
    )


def build_confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot counts into four rows per group, including empty cells, with percentages normalised by true class."""
    unpivot_sql = """stack(4,
        0L, 0L, tn, tn + fp,
        0L, 1L, fp, tn + fp,
        1L, 0L, fn, tp + fn,
        1L, 1L, tp, tp + fn) AS (label, prediction, row_count, support)"""
    return counts_df.selectExpr(*by, unpivot_sql).selectExpr(
        *by,
        "label",
        "prediction",
        "row_count",
        "try_divide(100 * row_count, support) AS row_pct",
    )


def build_classification_report(
    counts_df: DataFrame,
    by: Sequence[str] = (),
    class_names: Sequence[str] = ("negative", "positive"),
) -> DataFrame:
    """Return four rows per group: metrics and support for each class, then the macro and weighted averages."""
    entries = [
        (class_names[0], _NEGATIVE_METRICS, "tn + fp"),
        (class_names[1], _POSITIVE_METRICS, "tp + fn"),
        ("macro_avg", _MACRO_METRICS, _ROW_COUNT_SQL),
        ("weighted_avg", _WEIGHTED_METRICS, _ROW_COUNT_SQL),
    ]
    struct_exprs = [
        f"struct({text_literal(name)} AS entry, {', '.join(_alias_expressions(metrics))}, {support} AS support)"
        for name, metrics, support in entries
    ]
    return counts_df.selectExpr(*by, f"inline(array({', '.join(struct_exprs)}))")


def sweep_thresholds(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute positive-class counts and metrics for `score >= threshold` at thresholds of 1%, 2%, ... 99%."""
    histogram_df = scored_df.groupBy(
        *by, "label", floor_step_index(F.col("score"), 100).alias("_reached")
    ).count()
    counts_df = (
        histogram_df.withColumn("threshold_pct", F.expr("explode(sequence(1L, 99L))"))
        .groupBy(*by, "threshold_pct")
        .agg(
            F.expr("sum(if(label = 1 AND _reached >= threshold_pct, count, 0)) AS tp"),
            F.expr("sum(if(label = 0 AND _reached >= threshold_pct, count, 0)) AS fp"),
            F.expr("sum(if(label = 1 AND _reached < threshold_pct, count, 0)) AS fn"),
        )
    )
    return with_positive_class_metrics(counts_df)


def select_best_thresholds(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest F1 and its threshold per group, breaking ties by the lowest threshold."""
    return sweep_df.groupBy(*by).agg(
        F.expr(
            "min_by(threshold_pct, struct(-f1, threshold_pct)) / 100 AS best_threshold"
        ),
        F.max("f1").alias("best_f1"),
    )
