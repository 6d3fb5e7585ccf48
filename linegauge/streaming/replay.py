"""Backfill streaming jobs by replaying archived raw rows in arrival order."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain.feeds import INGESTION_TIMESTAMP, Feed
from linegauge.operators.slices import with_range_bucket
from linegauge.session import run_concurrently
from linegauge.sources import files
from linegauge.sources.scratch import new_scratch_path
from linegauge.streaming.runtime import AppendTable

# Arrival order is guaranteed only across batches, not within one, so this bounds a stateful query's state size.
ROWS_PER_CORE = 500_000
_MAX_SCANS = 3


def get_raw_table(spark: SparkSession, folder: str, feed: Feed) -> AppendTable:
    """Return the feed's raw table under `folder`."""
    return AppendTable(spark, f"{folder}/{feed.name}", feed.raw_schema)


def compute_arrival_boundaries(
    dfs: Sequence[DataFrame],
    min_batches: int,
    arrival: str = INGESTION_TIMESTAMP,
    bounded: bool = True,
) -> list[float]:
    """Return arrival-time boundaries, in epoch seconds, that split `dfs` into roughly equal batches.

    If `bounded`, the batch count is raised as needed to keep each batch within about `ROWS_PER_CORE` rows per core.
    """
    arrivals = reduce(
        DataFrame.union,
        (table.select(F.unix_seconds(arrival).alias("second")) for table in dfs),
    )
    cores = arrivals.sparkSession.sparkContext.defaultParallelism
    num_batches = (
        max(min_batches, math.ceil(arrivals.count() / (ROWS_PER_CORE * cores)))
        if bounded
        else min_batches
    )
    probabilities = [index / num_batches for index in range(1, num_batches)]
    return (
        sorted(set(arrivals.approxQuantile("second", probabilities, 0.1 / num_batches)))
        if probabilities
        else []
    )


def portions(
    rows: DataFrame, cuts: Sequence[float], arrival: str = INGESTION_TIMESTAMP
) -> list[DataFrame]:
    """Split `rows` into batches at the `cuts` boundaries. With many boundaries, stage once to avoid repeated scans."""
    if len(cuts) < _MAX_SCANS:
        at_or_after = [
            F.col(arrival) >= F.timestamp_seconds(F.lit(int(boundary)))
            for boundary in cuts
        ]
        return [
            rows.filter(start & ~end)
            for start, end in pairwise([F.lit(True), *at_or_after, F.lit(False)])
        ]
    staged = _stage_batches(
        rows, cuts, arrival, new_scratch_path(rows.sparkSession, "portions")
    )
    return [
        staged.filter(f"_slice = {index}").drop("_slice")
        for index in range(len(cuts) + 1)
    ]


def _stage_batches(
    rows: DataFrame, cuts: Sequence[float], arrival: str, staging_path: str
) -> DataFrame:
    """Write `rows` partitioned by `_slice`, the index of their arrival-time range, and read them back."""
    bucketed_df = with_range_bucket(
        rows.withColumn("_second", F.unix_seconds(arrival)), "_second", cuts
    ).drop("_second")
    bucketed_df.hint("rebalance", "_slice").write.partitionBy("_slice").parquet(
        staging_path
    )
    return rows.sparkSession.read.schema(bucketed_df.schema).parquet(staging_path)


def _build_append_actions(
    rows: DataFrame, cuts: Sequence[float], table: AppendTable
) -> list[Callable[[], None]]:
    """Return one callable per batch that appends it to `table`. Staged files are moved rather than rewritten."""
    if len(cuts) < _MAX_SCANS:
        return [partial(table.append, batch_df) for batch_df in portions(rows, cuts)]
    # Stage next to the table, since files cannot be moved across file systems.
    staging_path = f"{table.path}-staged-{uuid.uuid4().hex}"
    _stage_batches(
        rows.select(table.schema.names), cuts, INGESTION_TIMESTAMP, staging_path
    )
    staged = (f"{staging_path}/_slice={index}" for index in range(len(cuts) + 1))
    return [
        partial(_move_staged_files, partition_path, table) for partition_path in staged
    ]


def _move_staged_files(staged: str, table: AppendTable) -> None:
    files.make_folder(table.spark, table.path)
    for name in files.list_names(table.spark, staged):
        if name.endswith(".parquet"):
            files.move_and_touch(
                table.spark,
                f"{staged}/{name}",
                f"{table.path}/part-{uuid.uuid4().hex}.parquet",
            )


def replay_deliveries(
    archive: Mapping[Feed, DataFrame], folder: str, runs: int = 2, stateful: bool = True
) -> Iterator[bool]:
    """Append each feed to its raw table under `folder` in batches, yielding up to `runs` times so jobs can run.

    Yields whether the archive is exhausted. With two or more runs, a backfill also exercises checkpoint
    recovery. Jobs that are not `stateful` need no ordering within a run, so they get one batch per run,
    which avoids sorting and staging a large archive.
    """
    dfs = list(archive.values())
    spark = dfs[0].sparkSession
    cuts = compute_arrival_boundaries(dfs, runs, bounded=stateful)
    build_tasks = (
        partial(_build_append_actions, rows, cuts, get_raw_table(spark, folder, feed))
        for feed, rows in archive.items()
    )
    actions_per_feed = run_concurrently(spark, *build_tasks)
    num_batches = len(cuts) + 1
    yield_points = {math.ceil(num_batches * run / runs) for run in range(1, runs + 1)}
    for index in range(num_batches):
        run_concurrently(spark, *(actions[index] for actions in actions_per_feed))
        if index + 1 in yield_points:
            yield index + 1 == num_batches
