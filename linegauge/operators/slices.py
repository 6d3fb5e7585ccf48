"""Range bucketing that splits a column into roughly equal-sized buckets, regardless of its distribution.

Partitioning a window by group and bucket limits each partition to one bucket, even for the largest
group. The boundaries are estimated once from a sketch and embedded in the plan as constants, so task
retries are deterministic. They only affect load balancing: results are exact for any boundaries.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.functions.sql_text import quoted
from linegauge.operators.quantiles import sketch_quantiles_sql, sketches

_RANGE_BUCKETS_PER_TASK = 4
_MAX_RANGE_BUCKETS = 20_000


def compute_range_quantiles(df: DataFrame, column: str) -> list[float]:
    """Estimate evenly spaced quantiles of a column of finite numbers, a few per shuffle task.

    A repeated quantile indicates a value that is too frequent for one bucket.
    """
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_buckets = min(num_tasks * _RANGE_BUCKETS_PER_TASK, _MAX_RANGE_BUCKETS)
    sketch_df = sketches(
        df, {column: f"double({quoted(column)})"}, size=200 + 3 * num_buckets
    )
    quantile_rows = sketch_df.selectExpr(
        sketch_quantiles_sql([i / num_buckets for i in range(1, num_buckets)])
    ).collect()
    return [
        quantile + 0.0 for (quantiles,) in quantile_rows for quantile in quantiles
    ] or [0.0]


def compute_range_boundaries(df: DataFrame, column: str) -> list[float]:
    return sorted(set(compute_range_quantiles(df, column)))


def with_range_bucket(
    df: DataFrame, column: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add the range bucket index `_slice`, which is monotonically non-decreasing in `column`."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol="_slice"
    )
    # Make the column non-nullable so joins do not infer a null filter that would recompute the bucket.
    return bucketizer.transform(df).withColumn(
        "_slice", F.expr("coalesce(int(_slice), 0)")
    )
