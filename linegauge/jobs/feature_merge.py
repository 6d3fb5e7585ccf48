"""Keep the feature table correct under late-arriving data by reading and recomputing only the affected days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain.events import MAX_LABEL_DELAY, join_labels, labelled
from linegauge.domain.features import (
    FEATURE_INPUTS,
    FEATURE_KEY,
    LOOKBACK,
    compute_rolling_features,
)
from linegauge.domain.feeds import LABEL_FEED
from linegauge.domain.history import History
from linegauge.operators.changes import get_rows_to_upsert
from linegauge.session import run_concurrently
from linegauge.sources.by_day import (
    DayPartitionedTable,
    epoch_day,
    collect_epoch_days,
    expand_days,
)
from linegauge.sources.scratch import materialize
from linegauge.sources.upserted import UpsertedTable

_MACHINE_DAY_KEY = ["machine_id", "day"]


def _filter_by_machine_days(df: DataFrame, machine_days: DataFrame) -> DataFrame:
    return (
        df.withColumn("day", epoch_day("timestamp"))
        .join(machine_days, _MACHINE_DAY_KEY, "left_semi")
        .drop("day")
    )


class IncrementalFeatures:
    """An incremental feature table, stored under `folder` alongside the clean inputs that later runs need."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days_per_folder: int = DayPartitionedTable.days_per_folder,
    ):
        self.spark = spark
        self.inspections = DayPartitionedTable(
            spark, f"{folder}/inspections", "timestamp", days_per_folder
        )
        self.verdicts = DayPartitionedTable(
            spark, f"{folder}/verdicts", LABEL_FEED.event_time, days_per_folder
        )
        self._layers = DayPartitionedTable(
            spark, f"{folder}/features", "timestamp", days_per_folder
        )
        self.features = UpsertedTable(
            self._layers, FEATURE_KEY, number_column="last_changed_run"
        )

    def read(self, days: set[int] | None = None) -> DataFrame:
        """Return the current feature rows with their `last_changed_run`, optionally filtered to `days`."""
        return (self.features if days is None else self._features_on(days)).read()

    def merge(self, run_number: int, batch: History) -> None:
        """Merge a batch of raw rows. Run numbers start at 1; interrupted or completed runs are safe to rerun."""
        completed_runs = self.features.upserts()
        if run_number <= completed_runs:
            return
        if run_number > completed_runs + 1:
            raise ValueError(
                f"run {completed_runs + 1} must finish before run {run_number}"
            )
        run_concurrently(
            self.spark,
            lambda: self.inspections.write(
                batch.clean_inspections.select(*FEATURE_INPUTS), run_number
            ),
            lambda: self.verdicts.write(
                batch.clean_verdicts.select(LABEL_FEED.record_schema.names), run_number
            ),
        )
        if run_number == 1:
            inspections = self.inspections.read()
            updates = compute_rolling_features(
                join_labels(inspections, self.verdicts.read()), census=inspections
            )
        else:
            updates = self._changes(run_number)
        self.features.upsert(updates)

    def judged_days(self, run_number: int) -> set[int]:
        """Return the days whose inspections could match a label from this run."""
        return expand_days(
            collect_epoch_days(self.verdicts.read(run_number), LABEL_FEED.event_time),
            before=MAX_LABEL_DELAY.days,
        )

    def verdicts_for(self, days: set[int]) -> DataFrame:
        """Return the labels ingested so far that could match an inspection on these days."""
        return self.verdicts.on_days(
            expand_days(days, after=MAX_LABEL_DELAY.days)
        ).read_appended()

    def _features_on(self, days: set[int]) -> UpsertedTable:
        return UpsertedTable(
            self._layers.on_days(days), FEATURE_KEY, self.features.number_column
        )

    def _changes(self, run_number: int) -> DataFrame:
        # An additional label duplicates its inspection in the join, so that inspection's day is affected too.
        candidate_inspections = self.inspections.on_days(
            self.judged_days(run_number)
        ).read_appended()
        newly_labelled = labelled(
            join_labels(candidate_inspections, self.verdicts.read(run_number))
        )
        affected_inspections = self.inspections.read(run_number).union(
            newly_labelled.select(*FEATURE_INPUTS)
        )
        # An event affects window frames on the following days; the preceding days are needed as lookback input.
        machine_days = materialize(
            affected_inspections.select(
                "machine_id", epoch_day("timestamp").alias("day")
            )
            .distinct()
            .withColumn(
                "later",
                F.explode(F.sequence(F.lit(-LOOKBACK.days), F.lit(LOOKBACK.days))),
            )
            .groupBy("machine_id", F.expr("day + later AS day"))
            .agg(F.expr("max(later) >= 0 AS affected")),
            "touched-days",
        )
        days = {day for (day,) in machine_days.select("day").distinct().collect()}

        affected_machine_days = machine_days.filter("affected")
        inspections = _filter_by_machine_days(
            self.inspections.on_days(days).read_appended(), machine_days
        )
        recomputed = compute_rolling_features(
            join_labels(inspections, self.verdicts_for(days)), census=inspections
        )
        existing = self._features_on(days).read(
            lambda df: _filter_by_machine_days(df, affected_machine_days)
        )
        return get_rows_to_upsert(
            existing,
            _filter_by_machine_days(recomputed, affected_machine_days),
            FEATURE_KEY,
        )
