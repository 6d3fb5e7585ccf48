"""Daily refresh pipeline, from landing files to the training tables.

landing -> bronze_* -+-> quarantine_*, rule_counts_*
                     +-> defect_events -+-> defect_spine
                                        +-> machine_features
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linegauge.domain.events import SPINE_SCHEMA, build_spine
from linegauge.domain.feeds import FEEDS, INSPECTION_FEED, LABEL_FEED, Feed
from linegauge.domain.serving import ServingTable
from linegauge.jobs.feature_tables import ModelTables, update_features
from linegauge.session import run_concurrently, configure
from linegauge.sources.by_day import DayPartitionedTable
from linegauge.streaming.ingest import read_raw_stream
from linegauge.streaming.label_join import LabelJoin
from linegauge.streaming.replay import get_raw_table
from linegauge.streaming.runtime import AppendTable, run_available_now
from linegauge.streaming.scoring import get_inference_table
from linegauge.streaming.validation import StreamValidator

LANDING_FORMATS = ("json", "parquet")


@dataclass(frozen=True)
class Warehouse:
    """Tables maintained by the refresh, publishing and live scoring jobs under one root folder."""

    spark: SparkSession
    folder: str

    def bronze(self, feed: Feed) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/bronze_{feed.name}", feed.raw_schema
        )

    def validation(self, feed: Feed) -> StreamValidator:
        return StreamValidator(feed, self.bronze(feed), self.folder)

    @property
    def label_join(self) -> LabelJoin:
        return LabelJoin(
            self.bronze(INSPECTION_FEED), self.bronze(LABEL_FEED), self.folder
        )

    @property
    def events(self) -> AppendTable:
        return self.label_join.events

    @property
    def spine(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/defect_spine", SPINE_SCHEMA)

    @property
    def features(self) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, f"{self.folder}/machine_features")

    @property
    def serving(self) -> ServingTable:
        return ServingTable(self.spark, f"{self.folder}/serving")

    @property
    def inference(self) -> AppendTable:
        return get_inference_table(self.spark, self.folder)

    @property
    def model_tables(self) -> ModelTables:
        return ModelTables(self.spine, self.features)

    def extend_spine(self) -> None:
        """Append new events to the spine."""
        run_available_now(self.spine.sink(build_spine(self.events.stream())))


def refresh(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    *,
    landing_format: str = "json",
    backlog: bool = False,
    final: bool = False,
) -> Warehouse:
    """Incrementally update every table under `output_path` from the new files in `landing_path`.

    `landing_path` has one subfolder per feed, containing JSON Lines, or Parquet that already includes the
    audit columns. Unlabelled inspections stay pending for later runs unless `final` is set.
    Set `backlog` when more files are about to land, to defer the feature table update to a later run.
    """
    if landing_format not in LANDING_FORMATS:
        raise ValueError(
            f"unknown landing format {landing_format!r}; expected one of {LANDING_FORMATS}"
        )
    configure(spark)
    warehouse = Warehouse(spark, output_path)

    def read_landing_stream(feed: Feed) -> DataFrame:
        if landing_format == "json":
            return read_raw_stream(spark, landing_path, feed, stamp_landing_time=True)
        return get_raw_table(spark, landing_path, feed).stream()

    def check_quality() -> None:
        validators = [warehouse.validation(feed) for feed in FEEDS]
        run_available_now(
            *(validator.quarantine_sink() for validator in validators),
            *(validator.counts_sink() for validator in validators),
        )

    def refresh_features() -> None:
        if not backlog:
            update_features(warehouse.features, warehouse.events.read())

    run_available_now(
        *(warehouse.bronze(feed).sink(read_landing_stream(feed)) for feed in FEEDS)
    )
    run_concurrently(
        spark,
        check_quality,
        warehouse.label_join.finish if final else warehouse.label_join.run,
    )
    run_concurrently(spark, warehouse.extend_spine, refresh_features)
    return warehouse
