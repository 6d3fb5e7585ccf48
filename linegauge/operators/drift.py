"""Distribution drift metrics that compare later periods with a baseline.

The input has grouping columns `by`, a `value` column, and a period column that is null for
baseline rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegauge.operators.running_totals import add_running_totals
from linegauge.operators.slices import compute_range_boundaries
from linegauge.sources.scratch import materialize


def ks_distances(
    df: DataFrame, by: Sequence[str], period_col: str, tie_key_sql: str = "value"
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance of each period from its group's baseline.

    Values must be finite doubles. Groups without a baseline are omitted. The result also has the
    count and mean of both samples: `baseline_rows`, `period_rows`, `baseline_mean`, `period_mean`.
    `tie_key_sql` can round `value` to control which values count as ties; it does not affect the means.

    A period's empirical CDF is flat between its values while the baseline's rises, so the largest
    difference occurs at or just below one of them. The baseline CDF is therefore computed once for
    all periods instead of being replicated for each.
    """
    grouped = df.groupBy(*by, period_col, F.expr(tie_key_sql).alias("value"))
    counts_df = materialize(
        grouped.agg(F.count("*").alias("own"), F.sum(df.value).alias("total")),
        "value-counts",
    )
    counts_df = counts_df.withColumn(
        "base", F.when(F.isnull(period_col), F.col("own")).otherwise(0)
    )
    boundaries = compute_range_boundaries(counts_df, "value")

    with_baseline_df = add_running_totals(
        counts_df, by=by, order="value", amounts=["base"], edges=boundaries
    )
    periods_df = materialize(
        with_baseline_df.filter(F.isnotnull(period_col)).filter("base_total > 0"),
        "baseline-shares",
    )
    cumulative_df = add_running_totals(
        periods_df,
        by=[*by, period_col],
        order="value",
        amounts=["own"],
        edges=boundaries,
    )

    cdf_diff_at = "own_upto / own_total - base_upto / base_total"
    cdf_diff_below = (
        "(base_upto - base_tied) / base_total - (own_upto - own) / own_total"
    )
    mean_sql = "sum(total) / sum(own)"
    distances_df = cumulative_df.groupBy(*by, period_col).agg(
        F.expr("max(base_total) AS baseline_rows"),
        F.expr("sum(own) AS period_rows"),
        F.expr(f"{mean_sql} AS period_mean"),
        F.expr(f"max(greatest({cdf_diff_at}, {cdf_diff_below})) AS ks_distance"),
    )
    baseline_means_df = (
        counts_df.filter(F.isnull(period_col))
        .groupBy(*by)
        .agg(F.expr(f"{mean_sql} AS baseline_mean"))
    )
    return distances_df.join(baseline_means_df, list(by))


def total_variation_distances(
    df: DataFrame, by: Sequence[str], period_col: str
) -> DataFrame:
    """Compute the total variation distance of each period's category distribution from its group's baseline.

    `tv_distance` is the fraction of rows that would have to change category to match the baseline.
    `rising_value` is the category whose proportion grew most, with ties broken lexicographically.
    Values must not be null. Groups without a baseline are omitted.
    """
    counts_df = materialize(
        df.groupBy(*by, period_col, "value").count(), "category-counts"
    )
    counts_df = counts_df.withColumn(
        "total", F.sum("count").over(Window.partitionBy(*by, period_col))
    )
    baseline_df = counts_df.filter(F.isnull(period_col))
    baseline_sizes_df = baseline_df.selectExpr(*by, "total AS baseline_rows").distinct()
    return (
        counts_df.filter(F.isnotnull(period_col))
        .join(baseline_sizes_df, list(by))
        .join(
            baseline_df.selectExpr(*by, "value", "count AS base"),
            [*by, "value"],
            "left",
        )
        .withColumn(
            "gain",
            F.expr("double(count) * baseline_rows - double(zeroifnull(base)) * total"),
        )
        .groupBy(*by, period_col, "baseline_rows", F.col("total").alias("period_rows"))
        .agg(
            F.expr("sum(greatest(gain, 0) / baseline_rows / total) AS tv_distance"),
            F.expr("min_by(value, struct(-gain, value)) AS rising_value"),
        )
    )
