"""Aggregate many columns in one pass, with one result row per column."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.functions.sql_text import text_literal

Statistics = Callable[[str], dict[str, str]]

_MAX_SHARDS = 1024


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Statistics,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and column, with `column_name` and the named SQL aggregates from `statistics(column)`.

    Unpivoting the aggregated result is much cheaper than unpivoting every input row.
    """
    struct_exprs = []
    for column in columns:
        aggregates_sql = ", ".join(
            f"{sql} AS {name}" for name, sql in statistics(column).items()
        )
        struct_exprs.append(
            f"struct({text_literal(column)} AS column_name, {aggregates_sql})"
        )
    return (
        df.groupBy(*by)
        .agg(F.expr(f"array({', '.join(struct_exprs)}) AS _entries"))
        .select(*by, F.inline("_entries"))
    )


def aggregate_per_shard(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Statistics,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run `aggregate_per_column` on up to 1,024 shards of the input partitions, for the caller to merge.

    Sketches are large, and a single-stage merge could send those of a million scan tasks to one reducer.
    """
    sharded_df = df.withColumn(
        "_shard", F.expr(f"spark_partition_id() % {_MAX_SHARDS}")
    )
    return aggregate_per_column(sharded_df, columns, statistics, [*by, "_shard"]).drop(
        "_shard"
    )
