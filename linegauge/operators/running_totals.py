"""Running totals over groups that are far too large for one window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegauge.operators.slices import with_range_bucket


def add_running_totals(
    counts_df: DataFrame,
    *,
    by: Sequence[str],
    order: str,
    amounts: Sequence[str],
    edges: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add three per-group sums for each column in `amounts`. The grouping columns must not be null.

    `<amount>_upto` is the running total by `order`, including ties; `<amount>_tied` is the sum of
    the tied rows only, and `<amount>_total` is the group total.

    Running totals are computed within the range buckets defined by `edges`, then offset by the totals
    of the preceding buckets. Ties share a bucket, so aggregate `counts_df` by `order` first.
    """
    bucketed_df = with_range_bucket(counts_df, order, edges)
    direction = F.desc if descending else F.asc

    bucket_window = Window.partitionBy(*by).orderBy(direction("_slice"))
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*by, "_slice")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *by,
            "_slice",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(
                    f"_{name}_before"
                )
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )

    running_window = Window.partitionBy(*by, "_slice").orderBy(direction(order))
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    bucket_sums_df = bucketed_df.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"_{name}_within")
            for name in amounts
        ),
        *(F.sum(name).over(ties_window).alias(f"{name}_tied") for name in amounts),
    )
    return bucket_sums_df.join(offsets_df, [*by, "_slice"]).select(
        *counts_df.columns,
        *(
            F.expr(f"_{name}_before + _{name}_within AS {name}_upto")
            for name in amounts
        ),
        *(f"{name}_{suffix}" for name in amounts for suffix in ("tied", "total")),
    )
