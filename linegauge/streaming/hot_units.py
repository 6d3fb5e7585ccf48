"""Salt hot serial numbers across the state partitions of the stream-stream join, whose key includes `_salt`.

A faulty scanner can assign the same serial number to a third of a feed's rows. Those rows are
distributed across many salts, and the other feed's rows for that serial are replicated to every salt.

Salting verdicts needs extra care: each inspection replica sees only a subset of the verdicts, so it
cannot determine that the inspection is unmatched. Replicas therefore emit matches only. The original
inspection keeps its salt and joins against a few boundary markers (verdict timestamps with a null
label), which determine whether it is emitted unlabelled.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.domain.feeds import INSPECTION_FEED, LABEL, LABEL_FEED
from linegauge.functions.times import time_bucket
from linegauge.operators.skew import NUM_SALTS, hash_bucket, salt_count

# Epoch microseconds; earlier than any timestamp with a four-digit year.
MIN_TIME_MICROS = -(10**17)

_COPY_SALTS = f"sequence({NUM_SALTS}, {2 * NUM_SALTS - 1})"


@dataclass(frozen=True)
class HotKeySalting:
    """Tracks each feed's hot hash buckets and salts rows by their `_turn` column (see `with_salt_index`).

    Salts from `NUM_SALTS` upward are reserved for joining hot verdicts. Each inspection bucket is paired with
    the event time at which salting starts: that of the latest unreplicated verdict in the join state.
    Buckets are never removed.
    """

    inspections: Sequence[tuple[int, int]] = ()
    verdicts: Sequence[int] = ()

    def salt_inspections(self, df: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"{bucket}L, {start_micros}L" for bucket, start_micros in self.inspections
        )
        start_micros = F.expr(f"CAST(map({map_entries}) AS MAP<BIGINT, BIGINT>)")[
            hash_bucket("unit_id")
        ]
        base_salts = F.array(
            F.when(
                F.unix_micros(INSPECTION_FEED.event_time) >= start_micros,
                F.col("_turn"),
            ).otherwise(0)
        )
        salts = F.when(
            _unit_in_buckets(self.verdicts), F.concat(base_salts, F.expr(_COPY_SALTS))
        ).otherwise(base_salts)
        return df.withColumn("_salt", F.explode(salts)).drop("_turn")

    def salt_verdicts(self, df: DataFrame, join_window: timedelta) -> DataFrame:
        is_hot = _unit_in_buckets(self.verdicts) & F.isnotnull(LABEL)
        df = df.select(*LABEL_FEED.record_schema.names, "_turn")
        if self.verdicts:
            df = _with_boundary_markers(df, is_hot, join_window)
        base_salts = F.sequence(
            F.lit(0), salt_count(_unit_in_buckets(dict(self.inspections))) - 1
        )
        hot_salts = F.array(F.zeroifnull("_turn") + NUM_SALTS)
        return df.withColumn(
            "_salt", F.explode(F.when(is_hot, hot_salts).otherwise(base_salts))
        ).drop("_turn")


def _unit_in_buckets(buckets: Iterable[int]) -> Column:
    return hash_bucket("unit_id").isin(list(buckets))


def make_salted_replicas(inspections: DataFrame) -> DataFrame:
    """Return only the salted replicas, for inspections whose original row is already in the join state."""
    return inspections.withColumn("_salt", F.explode(F.expr(_COPY_SALTS)))


def _with_boundary_markers(
    verdicts: DataFrame, is_hot: Column, join_window: timedelta
) -> DataFrame:
    """Add marker rows at each unit's earliest and latest hot verdict time in every half join window.

    Any join window that contains a hot verdict then also contains a marker. Markers are computed per
    Arrow batch because a streaming aggregation would delay them.
    """
    time_col = LABEL_FEED.event_time

    def add_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            grouped = table.filter(table["_period"].is_valid()).group_by(
                ["unit_id", "_period"]
            )
            markers = [
                grouped.aggregate([(time_col, agg)]).rename_columns(
                    {f"{time_col}_{agg}": time_col}
                )
                for agg in ("min", "max")
            ]
            yield from pa.concat_tables(
                [table, *markers], promote_options="default"
            ).to_batches()

    bucketed_df = verdicts.withColumn(
        "_period", F.when(is_hot, time_bucket(F.unix_micros(time_col), join_window / 2))
    )
    return bucketed_df.mapInArrow(add_markers, bucketed_df.schema.toNullable()).drop(
        "_period"
    )


def with_salt_index(parquet_df: DataFrame) -> DataFrame:
    """Add `_turn`, a round-robin salt index based on the row's position in its file.

    Using the position spreads duplicate rows across salts and is deterministic on retry.
    """
    return parquet_df.withColumn(
        "_turn", F.expr(f"int(coalesce(_metadata.row_index % {NUM_SALTS}, 0))")
    )


def drop_salting_artifacts(joined_df: DataFrame) -> DataFrame:
    """Drop boundary marker matches and unmatched replicas from the join output."""
    return joined_df.filter(
        f"{LABEL} IS NOT NULL OR ({LABEL_FEED.event_time} IS NULL AND _salt < {NUM_SALTS})"
    )
