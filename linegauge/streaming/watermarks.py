"""Measure how many rows a plain event-time watermark drops from each delivery of a feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linegauge.domain.feeds import INGESTION_TIMESTAMP, Feed
from linegauge.functions.times import to_micros
from linegauge.sources.scratch import new_scratch_path
from linegauge.sources.small import collect_bounded, create_small_df
from linegauge.sources.versioned import VersionedTable
from linegauge.streaming.runtime import AppendTable, batch_sink, run_available_now

_DELIVERY_SCHEMA = StructType(
    [StructField("delivery", LongType()), StructField("event_micros", LongType())]
)
_REPORT_SCHEMA = (
    "delivery BIGINT, watermark TIMESTAMP, kept_rows BIGINT, dropped_rows BIGINT"
)


@dataclass(frozen=True)
class WatermarkAudit:
    """Counts the rows in each micro-batch that the feed's watermark would keep or drop.

    The only state is one persisted row per batch and the maximum event time so far, so it does not
    grow with the row count and survives restarts.
    """

    spark: SparkSession
    feed: Feed
    folder: str

    @property
    def delivered(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/deliveries", _DELIVERY_SCHEMA)

    @property
    def counts(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/counts")

    def run(self) -> None:
        """Process all rows delivered since the last run as a single batch with one watermark."""
        run_available_now(
            batch_sink(self.delivered.stream(), self.counts.path, self._count)
        )

    def report(self) -> DataFrame:
        """Return the `watermark` and the kept and dropped row counts per `delivery`.

        Rows at or before the watermark count as dropped. The first delivery has a null watermark.
        """
        if not self.counts.versions():
            return create_small_df(self.spark, [], _REPORT_SCHEMA)
        return self.counts.read_appended().drop("greatest")

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_max = F.lit(
            self.counts.properties(batch_id - 1)["greatest"] if batch_id else None
        ).cast("long")
        watermark = (
            previous_max
            - F.pmod(previous_max, F.lit(1000))
            - to_micros(self.feed.lateness)
        )
        dropped_count = F.count_if(F.col("event_micros") <= watermark)
        counts_df = batch_df.groupBy("delivery").agg(
            F.timestamp_micros(watermark).alias("watermark"),
            (F.count("*") - dropped_count).alias("kept_rows"),
            dropped_count.alias("dropped_rows"),
            F.max("event_micros").alias("greatest"),
        )
        running_max = F.greatest(F.max("greatest"), previous_max).alias("greatest")
        self.counts.write(
            counts_df,
            batch_id,
            describe=lambda written_df: written_df.agg(running_max).first().asDict(),
        )


def watermark_report(feed: Feed, raw: DataFrame, folder: str) -> DataFrame:
    """Replay a feed's clean rows through a `WatermarkAudit`, one calendar year of arrivals per run."""
    spark = raw.sparkSession
    audit = WatermarkAudit(spark, feed, folder)
    staging_path = new_scratch_path(spark, "arrival-years")
    deliveries = (
        feed.clean(raw)
        .select(F.year(INGESTION_TIMESTAMP), F.unix_micros(feed.event_time))
        .toDF(*_DELIVERY_SCHEMA.names)
    )
    deliveries.write.partitionBy("delivery").parquet(staging_path)
    staged_df = spark.read.schema(_DELIVERY_SCHEMA).parquet(staging_path)
    for (year,) in sorted(
        collect_bounded(staged_df.select("delivery").distinct(), "years")
    ):
        audit.delivered.append(staged_df.filter(F.col("delivery") == year))
        audit.run()
    return (
        audit.report()
        .select(F.lit(feed.name).alias("feed"), "*")
        .withColumnRenamed("delivery", "delivery_year")
    )
