"""Skew detection and join strategies for hot keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.sources.scratch import materialize

NUM_HASH_BUCKETS = 4096
SKEW_THRESHOLD_ROWS = 10_000
NUM_SALTS = 128
TILE_SIZE = 1000


def hash_bucket(key: Column | str) -> Column:
    """Hash a key into one of `NUM_HASH_BUCKETS` buckets."""
    return F.pmod(F.xxhash64(key), F.lit(NUM_HASH_BUCKETS))


def find_skewed_buckets(
    df: DataFrame, key: str, crowd_rows: int = SKEW_THRESHOLD_ROWS
) -> list[int]:
    """Return the hash buckets whose row count exceeds twice the mean by more than `crowd_rows`.

    Counting by bucket instead of by key takes one scan, needs a minimal shuffle and collects at most
    `NUM_HASH_BUCKETS` counts to the driver.
    """
    return find_skewed_buckets_from_counts(
        dict(df.filter(F.isnotnull(key)).groupBy(hash_bucket(key)).count().collect()),
        crowd_rows,
    )


def find_skewed_buckets_from_counts(
    counts: Mapping[int, int], crowd_rows: int
) -> list[int]:
    """Apply the `find_skewed_buckets` threshold to precomputed row counts per bucket."""
    threshold = 2 * sum(counts.values()) / NUM_HASH_BUCKETS + crowd_rows
    return sorted(bucket for bucket, count in counts.items() if count > threshold)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    crowd_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Join to a lookup table with one row per key, salting each hot key across `NUM_SALTS` tasks.

    Adaptive query execution (AQE) cannot split a skewed join whose other side is still partitioned by
    its aggregation. Salting forces a new shuffle on both sides, so AQE can also split any partition
    that is still too large after salting. Only `lookup_df` rows in skewed buckets are replicated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: it would repeat unmatched keys"
        )
    skewed_buckets = find_skewed_buckets(df, key, crowd_rows)
    if not skewed_buckets:
        return df.join(lookup_df, key, how)
    num_salts = salt_count(hash_bucket(key).isin(skewed_buckets))
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def salt_count(is_skewed: Column) -> Column:
    return F.when(is_skewed, NUM_SALTS).otherwise(1)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Inner join two materialized, deduplicated tables whose join key may be skewed on both sides.

    AQE misses such keys because their input is small in bytes even though they produce many pairs. Their rows
    are split into blocks of about `tile_side` rows, and the block pairs are distributed across all tasks.
    """
    keys_df = left.select(key, F.lit(0).alias("_side")).union(
        right.select(key, F.lit(1))
    )
    block_counts = (
        F.expr(f"ceil(count_if(_side = {side}) / {tile_side}) AS _blocks{side}")
        for side in (0, 1)
    )
    skewed_keys_df = materialize(
        keys_df.groupBy(key).agg(*block_counts).filter("_blocks0 * _blocks1 > 1"),
        "crowded-keys",
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [key, "_block0", "_block1"]

    def partition_by_tile(df: DataFrame, side: int) -> DataFrame:
        block_id = F.zeroifnull(
            F.pmod(F.xxhash64(*df.columns), F.col(f"_blocks{side}"))
        )
        other_block_ids = F.expr(
            f"explode(sequence(0, coalesce(_blocks{1 - side}, 1) - 1))"
        )
        tiled_df = df.join(skewed_keys_df, key, "left").withColumns(
            {f"_block{side}": block_id, f"_block{1 - side}": other_block_ids}
        )
        return tiled_df.drop("_blocks0", "_blocks1").repartition(
            num_partitions, *join_keys
        )

    return (
        partition_by_tile(left, 0)
        .join(partition_by_tile(right, 1).hint("merge"), join_keys)
        .drop("_block0", "_block1")
    )
