"""Append-only streaming tables, sinks, and helpers for running queries with the available-now trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from linegauge.session import is_local
from linegauge.sources import files
from linegauge.sources.versioned import VersionedTable

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_PROGRESS_RETENTION_CONF = "spark.sql.streaming.numRecentProgressUpdates"
_BATCH_BYTES_PER_CORE = 64 << 20


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch input size in bytes, scaled to the cluster's core count."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table, written either by a single stream or by batch appends."""

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def checkpoint(self) -> str:
        """Checkpoint location of the stream that writes this table. Table readers ignore this folder."""
        return f"{self.path}/_checkpoint"

    def read(self) -> DataFrame:
        files.make_folder(self.spark, self.path)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream. Each micro-batch reads all new files, or up to `batch_bytes`, oldest first."""
        files.make_folder(self.spark, self.path)
        options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(self.path)
        )

    def append(self, df: DataFrame) -> None:
        df.select(self.schema.names).write.mode("append").parquet(self.path)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each row of `stream` exactly once, even across restarts."""
        writer = stream.select(self.schema.names).writeStream.format("parquet")
        return writer.options(path=self.path, checkpointLocation=self.checkpoint)


def batch_sink(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its ID to `process_batch`, which must be idempotent."""
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )


def summary_sink(
    stream: DataFrame,
    table: VersionedTable,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Return a writer that appends a summary of each micro-batch. Retried batches are not double-counted."""
    return batch_sink(
        stream,
        table.path,
        lambda batch_df, batch_id: table.write(summarise(batch_df), version=batch_id),
    )


def run_available_now(*writers: DataStreamWriter) -> list[StreamingQuery]:
    """Run queries concurrently over the currently available input. If one fails, all are stopped."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return queries


@contextmanager
def stateful_defaults(spark: SparkSession, counts_rows: bool = True) -> Iterator[None]:
    """Apply default configs to stateful queries started inside the block, unless already set on the session.

    State uses one partition per core, because every partition commits in every batch and adaptive query
    execution cannot coalesce them. On a cluster, state is stored off-heap in RocksDB. Progress updates are
    retained for an entire backlog so that no batch's dropped rows are missed. To report the state row count,
    RocksDB looks up every key before writing or deleting it; `counts_rows=False` skips those lookups.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        defaults = {_SHUFFLE_PARTITIONS_CONF: cores}
    else:
        # The cluster may still be scaling up, and a checkpoint's partition count cannot be changed later.
        defaults = {
            _SHUFFLE_PARTITIONS_CONF: max(cores, 200),
            _STATE_STORE_CONF: _ROCKSDB_PROVIDER,
        }
    defaults[_PROGRESS_RETENTION_CONF] = 100_000
    if not counts_rows:
        defaults[_TRACK_STATE_ROWS_CONF] = "false"
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
