"""Precision-recall, ROC and calibration curves over the full dataset, for any number of groups at once.

The input has a `label` of 0 or 1, a `score` from 0 to 1, and non-null grouping columns `by`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegauge.functions.numbers import ceil_step_index
from linegauge.operators.quantiles import sketch_quantiles_sql, sketches
from linegauge.operators.running_totals import add_running_totals
from linegauge.operators.slices import compute_range_boundaries
from linegauge.sources.scratch import materialize

# Binary search depth: 2^9 - 1 cut points, each with its own bin, give at most 1,023 bins.
_SEARCH_STEPS = 9


def _class_counts(scored: DataFrame, *keys: str) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.expr("count_if(label = 1) AS pos"), F.expr("count_if(label = 0) AS neg")
    )


def score_steps(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts per group and distinct score, the shared input for the curves and AUC.

    `pos` and `neg` count the rows with that score, `tp` and `fp` count the rows at or above it, and
    `pos_total` and `neg_total` count the whole group.
    """
    cumulative_df = add_running_totals(
        _class_counts(scored, *by, "score"),
        by=by,
        order="score",
        amounts=["pos", "neg"],
        edges=compute_range_boundaries(scored, "score"),
        descending=True,
    )
    return cumulative_df.selectExpr(
        *by,
        "score",
        "pos",
        "neg",
        "pos_upto AS tp",
        "neg_upto AS fp",
        "pos_total",
        "neg_total",
    )


def pr_points(threshold_counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at each threshold, with prevalence as the curve's baseline."""
    return threshold_counts_df.selectExpr(
        *by,
        "score",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, pos_total) AS recall",
        "pos_total / (pos_total + neg_total) AS prevalence",
    )


def roc_points(threshold_counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute false and true positive rates at each threshold. A rate is null if its class is absent."""
    return threshold_counts_df.selectExpr(
        *by,
        "score",
        "try_divide(fp, neg_total) AS fpr",
        "try_divide(tp, pos_total) AS tpr",
    )


def compute_auc(threshold_counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `positives`, `negatives` and the trapezoidal `auc_roc` and `auc_pr` per group.

    The precision-recall curve starts at recall 0 with the precision of the highest score. An AUC
    is null if a required class is absent. `auc_pr` drives model promotion, so it is summed as a
    decimal: the result is independent of row order, and models with the same ranking tie exactly.
    """
    precision = "tp / (tp + fp)"
    prev_precision = f"coalesce(try_divide(tp - pos, tp + fp - pos - neg), {precision})"
    trapezoid_area = f"if(pos > 0, CAST(pos * ({precision} + {prev_precision}) / 2 AS DECIMAL(36, 20)), NULL)"
    return threshold_counts_df.groupBy(*by).agg(
        F.expr("sum(pos) AS positives"),
        F.expr("sum(neg) AS negatives"),
        F.expr(
            "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS auc_roc"
        ),
        F.expr(f"try_divide(double(sum({trapezoid_area})), sum(pos)) AS auc_pr"),
    )


def exact_areas(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact `compute_auc` metrics, using every distinct score as a threshold."""
    return compute_auc(score_steps(scored, by), by)


def binned_areas(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate the `compute_auc` metrics using about a thousand score bins per group.

    The cut points are quantiles of the positive class's scores, and each gets its own bin. Only
    positives between two cut points add error, and no such bin holds more than about 1/500 of the
    positives, which keeps the ROC AUC error within about 0.001. The cut points are materialized so
    Spark knows their size, and the join needs no shuffle if they fit under the broadcast threshold.
    """
    num_cuts = 2**_SEARCH_STEPS - 1
    probabilities = [index / (num_cuts - 1) for index in range(num_cuts)]
    sketches_df = sketches(scored.filter("label = 1"), {"score": "score"}, by)
    cut_points_df = materialize(
        sketches_df.selectExpr(*by, f"{sketch_quantiles_sql(probabilities)} AS _cuts"),
        "cut-points",
    )
    binned_df = _with_bin(scored.join(cut_points_df, list(by), "left"))
    cumulative_window = Window.partitionBy(*by).orderBy(F.desc("_bin"))
    cumulative_counts = {
        "tp": F.sum("pos").over(cumulative_window),
        "fp": F.sum("neg").over(cumulative_window),
    }
    return compute_auc(
        _class_counts(binned_df, *by, "_bin").withColumns(cumulative_counts), by
    )


def _with_bin(rows: DataFrame) -> DataFrame:
    """Add `_bin` by binary search over `_cuts`. Scores on a cut point get odd bins; others get even bins."""
    rows = rows.withColumn("_reached", F.lit(0))
    for stride in (2**power for power in reversed(range(_SEARCH_STEPS))):
        increment_sql = f"if(score >= _cuts[_reached + {stride - 1}], {stride}, 0)"
        rows = rows.withColumn("_reached", F.expr(f"_reached + {increment_sql}"))
    return rows.withColumn(
        "_bin", F.expr("2 * _reached - int(score <=> get(_cuts, _reached - 1))")
    )


def calibration_bins(
    scored: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate in equal-width, right-closed bins numbered from 1."""
    bin_no = F.greatest(ceil_step_index(F.col("score"), num_bins), F.lit(1)).alias(
        "bin_no"
    )
    return scored.groupBy(*by, bin_no).agg(
        F.count("*").alias("row_count"),
        F.avg("score").alias("mean_probability"),
        F.avg("label").alias("positive_rate"),
    )
