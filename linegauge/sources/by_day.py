"""A versioned table partitioned by time, so that reads of a few days skip most other data."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linegauge.functions.sql_text import quoted
from linegauge.functions.times import to_micros
from linegauge.sources import files
from linegauge.sources.versioned import MetadataFn, VersionedTable

_MICROS_PER_DAY = to_micros(timedelta(days=1))


def epoch_day(time_column: str) -> Column:
    """Convert a timestamp column to whole UTC days since the Unix epoch."""
    return F.unix_date(F.to_date(time_column))


def collect_epoch_days(df: DataFrame, time_column: str) -> set[int]:
    """Collect the distinct epoch days in `df`. The result size is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(epoch_day(time_column)).distinct().collect()}


def expand_days(days: Collection[int], before: int = 0, after: int = 0) -> set[int]:
    return {day + offset for day in days for offset in range(-before, after + 1)}


def is_on_days(time_column: str, days: Collection[int]) -> Column:
    """Build a predicate matching the given epoch days, using timestamp ranges to allow Parquet predicate pushdown."""
    starts = sorted(day for day in days if day - 1 not in days)
    ends = sorted(day + 1 for day in days if day + 1 not in days)
    ranges = (
        f"{quoted(time_column)} >= timestamp_micros({start * _MICROS_PER_DAY}) AND {quoted(time_column)} < timestamp_micros({end * _MICROS_PER_DAY})"
        for start, end in zip(starts, ends)
    )
    return F.expr(" OR ".join(ranges) or "false")


@dataclass(frozen=True)
class DayPartitionedTable(VersionedTable):
    """A versioned table partitioned and sorted by the `time` column, with `days_per_folder` days per partition.

    Reads prune partitions outside the requested days, and Parquet statistics skip other days within a partition.
    """

    time: str = "timestamp"
    days_per_folder: int = 32
    days: frozenset[int] | None = None

    def on_days(self, days: Collection[int]) -> Self:
        """Return a view of this table whose reads are filtered to the given epoch days."""
        return replace(self, days=frozenset(days))

    def whole_periods(self, days: Collection[int]) -> set[int]:
        """Return every epoch day in the partitions that contain `days`."""
        return expand_days(
            {day - day % self.days_per_folder for day in days},
            after=self.days_per_folder - 1,
        )

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        describe: MetadataFn | None = None,
    ) -> int:
        if version is not None and self.has(version):
            return version
        return self._write(df, version, describe, inherited={})

    def replace_periods(self, df: DataFrame, describe: MetadataFn | None = None) -> int:
        """Write the next version, replacing the partitions in `df` and reusing the latest version's files for the rest."""
        return self._write(
            df,
            None,
            describe,
            inherited=(
                _get_partition_folders(self.properties()) if self.versions() else {}
            ),
        )

    def _write(
        self,
        df: DataFrame,
        version: int | None,
        describe: MetadataFn | None,
        inherited: dict[int, str],
    ) -> int:
        folder = self.new_folder()
        with_period_df = df.withColumn(
            "period", F.floor(epoch_day(self.time) / self.days_per_folder)
        )
        sorted_df = with_period_df.hint("rebalance", "period").sortWithinPartitions(
            "period", self.time
        )
        sorted_df.write.partitionBy("period").parquet(folder)
        periods = [
            int(name.partition("=")[2])
            for name in files.list_names(self.spark, folder)
            if "=" in name
        ]
        partition_metadata = {
            "periods": sorted(periods),
            "inherited": sorted(inherited.items()),
        }

        def build_metadata(written_df: DataFrame) -> dict:
            return (
                describe(written_df.drop("period")) if describe else {}
            ) | partition_metadata

        return self.publish(folder, df.schema, version, build_metadata)

    def _read(self, entries: Sequence[dict]) -> DataFrame:
        selected_periods = (
            None
            if self.days is None
            else {day // self.days_per_folder for day in self.days}
        )
        partition_paths = [
            f"{self.path}/{folder}/period={period}"
            for entry in entries
            for period, folder in _get_partition_folders(entry).items()
            if selected_periods is None or period in selected_periods
        ]
        df = self.spark.read.schema(
            StructType.fromJson(json.loads(entries[-1]["schema"]))
        ).parquet(*partition_paths)
        return df if self.days is None else df.filter(is_on_days(self.time, self.days))


def _get_partition_folders(entry: dict) -> dict[int, str]:
    """Map each partition in a manifest entry to the data folder that stores it."""
    return dict(entry.get("inherited", ())) | dict.fromkeys(
        entry["periods"], entry["folder"]
    )
