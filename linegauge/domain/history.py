"""Raw history of both feeds and the batch tables derived from it."""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.domain.events import join_labels, labelled, build_spine
from linegauge.domain.features import compute_rolling_features
from linegauge.domain.feeds import (
    INGESTION_TIMESTAMP,
    INSPECTION_FEED,
    LABEL_FEED,
    Feed,
)
from linegauge.domain.training_set import TRAINING_COLUMNS, join_features_at_event_time
from linegauge.operators.splits import TRAINING_MODES, SplitWindows
from linegauge.sources.scratch import materialize


def ingested_between(since: date | None = None, before: date | None = None) -> Column:
    """Return a predicate for raw rows ingested in `[since, before)`. None leaves that side unbounded."""
    conditions = [
        f"{INGESTION_TIMESTAMP} {op} TIMESTAMP '{day}'"
        for op, day in ((">=", since), ("<", before))
        if day
    ]
    return F.expr(" AND ".join(conditions) or "true")


@dataclass(frozen=True)
class History:
    """Raw feeds and derived tables. Tables before `spine` are lazy, so callers benefit from column pruning."""

    inspections: DataFrame
    verdicts: DataFrame
    inspected_through: date | None = None

    def raw(self, feed: Feed) -> DataFrame:
        return {INSPECTION_FEED: self.inspections, LABEL_FEED: self.verdicts}[feed]

    def ingested(
        self, since: date | None = None, before: date | None = None
    ) -> "History":
        """Filter both feeds by ingestion time, to reproduce the input of an earlier refresh."""
        in_period = ingested_between(since, before)
        return replace(
            self,
            inspections=self.inspections.filter(in_period),
            verdicts=self.verdicts.filter(in_period),
        )

    @cached_property
    def clean_inspections(self) -> DataFrame:
        clean_df = INSPECTION_FEED.clean(self.inspections)
        return (
            clean_df.filter(F.to_date("timestamp") <= self.inspected_through)
            if self.inspected_through
            else clean_df
        )

    @cached_property
    def clean_verdicts(self) -> DataFrame:
        return LABEL_FEED.clean(self.verdicts)

    @cached_property
    def events(self) -> DataFrame:
        """Clean inspections joined to their labels, including late-arriving rows from either feed."""
        return join_labels(self.clean_inspections, self.clean_verdicts)

    @cached_property
    def features(self) -> DataFrame:
        return compute_rolling_features(self.events, census=self.clean_inspections)

    @cached_property
    def featured_inspections(self) -> DataFrame:
        return join_features_at_event_time(self.clean_inspections, self.features)

    @cached_property
    def spine(self) -> DataFrame:
        """The spine, materialized on first access so the label join runs once for its rows and their features."""
        return materialize(build_spine(self.events), "spine")

    @cached_property
    def featured_spine(self) -> DataFrame:
        return join_features_at_event_time(
            self.spine, compute_rolling_features(self.spine)
        ).select(*TRAINING_COLUMNS)

    @cached_property
    def training_set(self) -> DataFrame:
        return labelled(self.featured_spine)

    def training_rows(self, windows: SplitWindows, mode: str = "train") -> DataFrame:
        """Return the `training_set` rows for `mode`. Later inspections cannot affect them and are skipped."""
        mode_filter = windows.in_mode(mode)
        _, end_date = windows.bounds(TRAINING_MODES[mode])
        return replace(self, inspected_through=end_date).training_set.filter(
            mode_filter
        )
