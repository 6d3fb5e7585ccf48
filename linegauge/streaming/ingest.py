"""Ingest landed JSON files as raw rows with lineage columns, without validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain.feeds import INGESTION_TIMESTAMP, Feed
from linegauge.sources.landing import stream_records
from linegauge.streaming.runtime import default_batch_bytes


def read_raw_stream(
    spark: SparkSession, landing_path: str, feed: Feed, stamp_landing_time: bool = False
) -> DataFrame:
    """Stream records from the feed's subfolder of `landing_path`, with `ingestion_timestamp` and `source_file`.

    The ingestion timestamp is the load time, or the file's landing time if `stamp_landing_time` is set.
    Using the landing time prevents a delayed job from causing rows to be classified as late.
    """
    records = stream_records(
        spark,
        f"{landing_path}/{feed.name}",
        feed.record_schema,
        default_batch_bytes(spark),
    )
    ingestion_time = F.col("landed_at") if stamp_landing_time else F.current_timestamp()
    return records.withColumn(INGESTION_TIMESTAMP, ingestion_time).select(
        feed.raw_schema.names
    )
