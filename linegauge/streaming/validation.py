"""Validate a streaming feed, quarantining invalid rows without failing the stream."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linegauge.domain.feeds import INGESTION_TIMESTAMP, Feed
from linegauge.operators.rules import Rule, rule_counts
from linegauge.sources.versioned import VersionedTable
from linegauge.streaming.runtime import AppendTable, summary_sink


@dataclass(frozen=True)
class StreamValidator:
    """Validates a raw table and writes the outputs under `folder`, each with its own sink and checkpoint."""

    feed: Feed
    raw: AppendTable
    folder: str

    @property
    def clean(self) -> AppendTable:
        return AppendTable(
            self.raw.spark,
            f"{self.folder}/clean_{self.feed.name}",
            self.feed.typed_schema,
        )

    @property
    def quarantine(self) -> AppendTable:
        return AppendTable(
            self.raw.spark,
            f"{self.folder}/quarantine_{self.feed.name}",
            self.feed.typed_schema,
        )

    @property
    def counts(self) -> VersionedTable:
        return VersionedTable(
            self.raw.spark, f"{self.folder}/rule_counts_{self.feed.name}"
        )

    def clean_sink(self) -> DataStreamWriter:
        return self.clean.sink(self.feed.clean(self.raw.stream()))

    def quarantine_sink(self) -> DataStreamWriter:
        return self.quarantine.sink(self.feed.rejected(self.raw.stream()))

    def counts_sink(self, rules: Sequence[Rule] | None = None) -> DataStreamWriter:
        """Return a writer that records pass/fail counts per ingestion date. `rules` defaults to the feed's rules."""
        active_rules = self.feed.rules if rules is None else rules
        typed_df = self.feed.typed(self.raw.stream()).withColumn(
            "ingestion_date", F.to_date(INGESTION_TIMESTAMP)
        )
        return summary_sink(
            typed_df,
            self.counts,
            lambda batch_df: rule_counts(batch_df, active_rules, by=["ingestion_date"]),
        )

    def daily_counts(self) -> DataFrame:
        """Sum the recorded pass/fail counts by `rule_name` and `ingestion_date`."""
        totals = (F.sum(name).alias(name) for name in ("passed_rows", "failed_rows"))
        return (
            self.counts.read_appended()
            .groupBy("rule_name", "ingestion_date")
            .agg(*totals)
        )
