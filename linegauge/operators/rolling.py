"""Trailing window aggregates per key that stay fast on dense keys and spread hot keys across tasks.

Spark's sliding windows recompute the whole frame for every row, which is quadratic in a key's
density, and they need all rows of a key in one partition. Instead:

1. Rows are pre-aggregated by key and timestamp, so duplicates add no window work.
2. Each key's history is split into time buckets (`_stretch`), with lookback rows from the previous bucket.
3. A bucket that is still too large for one task is salted into sub-partitions (`_lane`).
4. Spark sorts the partial aggregates, and each task merges them over all frames in O(n log frame).

If counting the input rows shows that no bucket is skewed, all of these steps share a single shuffle.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linegauge.functions.numbers import floor_to_multiple
from linegauge.functions.sql_text import finite_or_null, quoted
from linegauge.operators import frame_merge
from linegauge.sources.scratch import materialize

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(frame_merge)

LANE_ROWS = 1_000_000
# A time bucket is N times the longest span, so about 1/N of the rows are replicated for lookback.
_SPANS_PER_TIME_BUCKET = 8


@dataclass(frozen=True)
class TrailingAggregate(ABC):
    """An aggregate of `column` over the `span` ticks before each timestamp, output as column `name`."""

    name: str
    column: str
    span: int

    merge: ClassVar[frame_merge.MergeFunction] = np.add
    empty: ClassVar[float] = 0.0

    @abstractmethod
    def summary(self) -> list[str]:
        """Return SQL for the partial aggregates that `merge` combines."""

    @abstractmethod
    def value(self, partial_cols: Sequence[str]) -> str:
        """Return SQL that computes the final value from the merged partial aggregate columns."""


class Count(TrailingAggregate):
    """The number of non-null values."""

    def summary(self) -> list[str]:
        return [f"count({quoted(self.column)})"]

    def value(self, partial_cols: Sequence[str]) -> str:
        return f"bigint({partial_cols[0]})"


class Mean(TrailingAggregate):
    """The mean of the finite values, or null if there are none."""

    def summary(self) -> list[str]:
        return [
            f"count({finite_or_null(self.column)})",
            f"sum({finite_or_null(self.column)})",
        ]

    def value(self, partial_cols: Sequence[str]) -> str:
        count, total = partial_cols
        return f"try_divide({total}, {count})"


class Maximum(TrailingAggregate):
    """The maximum of the finite values, or null if there are none."""

    merge = np.maximum
    empty = -math.inf

    def summary(self) -> list[str]:
        return [f"max({finite_or_null(self.column)})"]

    def value(self, partial_cols: Sequence[str]) -> str:
        return finite_or_null(partial_cols[0])


class StdDev(TrailingAggregate):
    """The sample standard deviation of the finite values: null for fewer than two, 0 if all are equal."""

    merge = staticmethod(frame_merge.merge_moments)

    def summary(self) -> list[str]:
        x = finite_or_null(self.column)
        is_constant = f"min({x}) = max({x})"
        return [
            f"count({x})",
            f"if({is_constant}, min({x}), avg({x}))",
            f"if({is_constant}, 0, var_pop({x}) * count({x}))",
        ]

    def value(self, partial_cols: Sequence[str]) -> str:
        count, _, sum_sq_deviations = partial_cols
        return f"if({count} > 1, sqrt({sum_sq_deviations} / ({count} - 1)), NULL)"


def trailing_aggregates(
    df: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    clock: Column,
    grain: int,
    aggregates: Sequence[TrailingAggregate],
    at_instant: Sequence[Column] = (),
    census: DataFrame | None = None,
    lane_rows: int = LANE_ROWS,
) -> DataFrame:
    """Return one row per distinct key and time, with each aggregate over the ticks `[now - span, now - 1]`.

    Rows with a null key or time are dropped.

    Args:
        clock: Expression that converts `time` to integer ticks. Frames exclude all rows in the current tick.
            Negate it for a forward-looking window.
        grain: Size in ticks of the smallest time slice, which salting never splits. It must divide every span.
        at_instant: Additional named aggregates to compute over the rows at the current timestamp.
        census: Rows with the same keys and times as `df` that are cheaper to count for skew detection.
        lane_rows: Row count above which a time bucket is salted.
    """
    spans = [aggregate.span for aggregate in aggregates]
    if any(span <= 0 or span % grain for span in spans):
        raise ValueError(
            f"spans {spans} must be positive multiples of the grain {grain}"
        )
    layout = _PartitionLayout(
        keys, reach=max(spans), period=math.gcd(*spans), grain=grain
    )

    # Aggregates that differ only in span share their partial aggregate columns.
    partial_exprs = dict.fromkeys(
        expr for aggregate in aggregates for expr in aggregate.summary()
    )
    partial_aliases = {
        expr: f"_part{index}" for index, expr in enumerate(partial_exprs)
    }
    partial_aggs = [
        F.expr(f"double({expr}) AS {name}") for expr, name in partial_aliases.items()
    ]

    df = df.dropna(subset=[*keys, time])
    timestamp_aggs_df = df.groupBy(*keys, time).agg(*at_instant, *partial_aggs)
    skewed_buckets_df = layout.crowded_stretches(
        df if census is None else census, clock, lane_rows
    )
    bucket_cols = ["_stretch"] if skewed_buckets_df is None else ["_stretch", "_lane"]
    partition_cols = [*bucket_cols, *keys]
    if skewed_buckets_df is None and census is None:
        # The input itself was counted and every bucket fits in a task, so pre-aggregation and merging share a shuffle.
        repartitioned_df = layout.into_stretches(
            df.withColumn("_tick", clock)
        ).repartition(*partition_cols)
        bucketed_df = layout.with_offset(
            repartitioned_df.groupBy(*partition_cols, time).agg(
                *at_instant, *partial_aggs
            ),
            clock,
        )
    else:
        bucketed_df = layout.into_stretches(
            timestamp_aggs_df.withColumn("_tick", clock)
        )
        if skewed_buckets_df is not None:
            grain_aggs_df = df.groupBy(
                *keys, floor_to_multiple(clock, grain).alias("_tick")
            ).agg(*partial_aggs)
            bucketed_df = layout.deal_into_lanes(
                bucketed_df, layout.into_stretches(grain_aggs_df), skewed_buckets_df
            )
        bucketed_df = bucketed_df.select(
            *timestamp_aggs_df.columns, *bucket_cols, "_offset", "_wanted"
        ).repartition(*partition_cols)

    sorted_df = bucketed_df.sortWithinPartitions(*partition_cols, "_offset", time)
    passthrough_schema = StructType(
        [
            field
            for field in timestamp_aggs_df.schema
            if field.name not in partial_aliases.values()
        ]
    )
    return _merge_partial_aggregates(
        sorted_df, partition_cols, passthrough_schema, aggregates, partial_aliases
    )


def aggregates_by_age(
    df: DataFrame,
    *,
    by: Sequence[str],
    age: Column,
    aggregates: Sequence[TrailingAggregate],
) -> DataFrame:
    """Compute trailing aggregates as of one reference time per group, which each row precedes by `age` ticks."""
    masked_aggs = [
        replace(aggregate, column=f"_in_frame{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    masked_cols = {
        masked.column: F.when(age.between(1, agg.span), F.col(agg.column))
        for agg, masked in zip(aggregates, masked_aggs)
    }
    partial_exprs = [
        {f"{agg.column}_{index}": expr for index, expr in enumerate(agg.summary())}
        for agg in masked_aggs
    ]
    partial_aggs = [
        F.expr(f"double({expr}) AS {name}")
        for exprs in partial_exprs
        for name, expr in exprs.items()
    ]
    final_exprs = [
        f"{agg.value(list(exprs))} AS {quoted(agg.name)}"
        for agg, exprs in zip(masked_aggs, partial_exprs)
    ]
    return (
        df.withColumns(masked_cols)
        .groupBy(*by)
        .agg(*partial_aggs)
        .selectExpr(*map(quoted, by), *final_exprs)
    )


def _merge_partial_aggregates(
    sorted_df: DataFrame,
    group: Sequence[str],
    carried: StructType,
    aggregates: Sequence[TrailingAggregate],
    partial_aliases: dict[str, str],
) -> DataFrame:
    frames, final_exprs = [], []
    for index, aggregate in enumerate(aggregates):
        input_cols = [partial_aliases[expr] for expr in aggregate.summary()]
        output_cols = [f"_frame{index}{name}" for name in input_cols]
        frames.append(
            frame_merge.WindowFrame(
                input_cols,
                output_cols,
                aggregate.span,
                aggregate.merge,
                aggregate.empty,
            )
        )
        final_exprs.append(
            f"{aggregate.value(output_cols)} AS {quoted(aggregate.name)}"
        )
    merge_batches = partial(
        frame_merge.merge_frames, group=group, carried=carried.names, frames=frames
    )
    schema = StructType(
        [
            *carried,
            *(
                StructField(name, DoubleType())
                for frame in frames
                for name in frame.outputs
            ),
        ]
    )
    return sorted_df.mapInArrow(merge_batches, schema).selectExpr(
        *map(quoted, carried.names), *final_exprs
    )


@dataclass(frozen=True)
class _PartitionLayout:
    """Time bucketing and salting scheme. `reach` is the longest span, and `period` is the GCD of all spans."""

    keys: Sequence[str]
    reach: int
    period: int
    grain: int

    def into_stretches(self, df: DataFrame) -> DataFrame:
        """Assign each row to a time bucket by `_tick`, replicating it to the next bucket if needed for lookback."""
        bucket_width = self.reach * _SPANS_PER_TIME_BUCKET
        bucket_start = f"_tick - pmod(_tick, {bucket_width})"
        buckets_sql = f"if(pmod(_tick, {bucket_width}) < {bucket_width - self.reach}, array({bucket_start}), array({bucket_start}, {bucket_start} + {bucket_width}))"
        return self.with_offset(
            df.selectExpr("*", f"explode({buckets_sql}) AS _stretch"), F.col("_tick")
        )

    @staticmethod
    def with_offset(df: DataFrame, tick: Column) -> DataFrame:
        """Add each row's `_offset` from its bucket start and a `_wanted` flag that is false for lookback rows."""
        return df.withColumns(
            {"_offset": tick - F.col("_stretch"), "_wanted": tick >= F.col("_stretch")}
        )

    def crowded_stretches(
        self, df: DataFrame, clock: Column, lane_rows: int
    ) -> DataFrame | None:
        """Return the skewed time buckets with their salt counts (`_lanes`), or None if none need salting."""
        counts_df = df.groupBy(
            *self.keys, floor_to_multiple(clock, self.reach).alias("_tick")
        ).count()
        num_salts = F.expr(
            f"least(ceil(sum(count) / {lane_rows}), {self.period // self.grain}) AS _lanes"
        )
        buckets_df = (
            self.into_stretches(counts_df)
            .groupBy(*self.keys, "_stretch")
            .agg(num_salts)
        )
        skewed_buckets_df = materialize(
            buckets_df.filter("_lanes > 1"), "crowded-stretches"
        )
        return None if skewed_buckets_df.isEmpty() else skewed_buckets_df

    def deal_into_lanes(
        self,
        timestamp_aggs_df: DataFrame,
        grain_aggs_df: DataFrame,
        skewed_buckets_df: DataFrame,
    ) -> DataFrame:
        """Salt each skewed time bucket into sub-partitions that can be computed independently.

        The salt is a hash of a grain's position within the period. A frame therefore starts and ends in
        grains with the same salt, and covers grains with other salts either fully or not at all. Each
        sub-partition needs its own per-timestamp partials, but only one partial for each remaining grain.
        """
        join_keys = [*self.keys, "_stretch"]
        salt = F.expr(
            f"coalesce(pmod(xxhash64(pmod(_tick, {self.period}) DIV {self.grain}), _lanes), 0)"
        )
        salted_df = timestamp_aggs_df.join(
            skewed_buckets_df, join_keys, "left"
        ).withColumn("_lane", salt)
        replicated_df = (
            grain_aggs_df.join(skewed_buckets_df, join_keys)
            .withColumn("_lane", F.expr("explode(sequence(0, _lanes - 1))"))
            .filter(F.col("_lane") != salt)
            .withColumn("_wanted", F.lit(False))
        )
        return salted_df.unionByName(replicated_df, allowMissingColumns=True)
