"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

They outlive any executor. Results are read from there lazily, so nothing is removed here; give the
folder an expiry policy.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from linegauge.session import is_local


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    root = root or tempfile.mkdtemp(prefix="linegauge-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint. This is cheaper than `materialize` if it is always read in full."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
