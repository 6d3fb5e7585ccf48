"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(
    app_name: str = "linegauge", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session for the library's jobs. Master and resources are left to `spark-submit`."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording a Python call site for every column operation makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs run the same wide plans many times, and recompiling the generated code is expensive.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the settings required by every job to an existing session.

    - Dates, months and timestamps without an offset are interpreted as UTC.
    - Timestamps are written as integers, because Parquet stores no statistics for Spark's default
      encoding, which prevents data skipping on time filters.
    - Skew join optimization is applied even if it adds a shuffle.
    - JSON objects may contain duplicate keys.
    - Arrow batches are limited in bytes, because a row count does not bound the size of string data.
      For the same reason, windows buffer only a few rows per partition in non-spillable memory.
    - Generated methods are limited to 8,000 bytes, because the JVM does not JIT-compile larger ones.
      Wider stages fall back to smaller methods.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    spark.conf.set("spark.sql.windowExec.buffer.in.memory.threshold", "64")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
