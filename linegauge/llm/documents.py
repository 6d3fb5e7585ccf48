"""Helpers for reading corpus tables and selecting documents by id, without shuffling text where possible."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linegauge.session import configure
from linegauge.sources.scratch import materialize

BROADCAST_ROWS = 2_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def pack_extra_columns(documents: DataFrame) -> DataFrame:
    """Nest all columns except `doc_id` and `text` in an `extras` struct to avoid name collisions."""
    extras = [
        _quoted_column(name)
        for name in documents.columns
        if name not in ("doc_id", "text")
    ]
    return documents.select("doc_id", "text", F.struct(*extras).alias("extras"))


def unpack_extra_columns(packed: DataFrame, documents: DataFrame) -> DataFrame:
    """Flatten the `extras` struct and select exactly the columns of `documents`."""
    return packed.select("doc_id", "text", "extras.*").select(
        *map(_quoted_column, documents.columns)
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the text that sorts last.

    The duplicate check reads only the ids, so documents are not shuffled if their ids are already unique.
    """
    valid_docs = documents.filter(F.isnotnull("doc_id"))
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    id_window = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), F.col("extras").cast("string")
    )
    deduplicated = (
        pack_extra_columns(valid_docs)
        .withColumn("version", F.row_number().over(id_window))
        .filter("version = 1")
    )
    return unpack_extra_columns(deduplicated, documents)


def prepare_lookup_join_side(rows: DataFrame, label: str) -> DataFrame:
    """Materialize narrow, fixed-width rows with unique join keys as the right side of a join.

    Broadcast them if there are at most `BROADCAST_ROWS`; otherwise use a shuffle hash join, as in
    `prepare_skew_join_side`.
    """
    materialized = materialize(rows, label)
    return materialized.hint(
        "broadcast" if materialized.count() <= BROADCAST_ROWS else "shuffle_hash"
    )


def prepare_skew_join_side(rows: DataFrame, label: str) -> DataFrame:
    """Materialize narrow rows with unique join keys as the right side of a join whose left side may be skewed.

    Adaptive query execution only splits a skewed key if both sides come directly from a shuffle, so an
    aggregate must be materialized first. The shuffle hash join avoids sorting the large side.
    """
    return materialize(rows, label).hint("shuffle_hash")
