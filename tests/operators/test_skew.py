"""Tests for skew handling: a hot key holding a third of the rows must not end up in a single partition."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from linegauge.operators.interval_join import left_interval_join
from linegauge.operators.rolling import Count, trailing_aggregates
from linegauge.operators.skew import (
    find_skewed_buckets,
    hash_bucket,
    salted_join,
    tiled_join,
)
from linegauge.operators.slices import compute_range_boundaries, with_range_bucket
from tests.support.compare import assert_same_rows


@pytest.fixture
def small_cluster(spark):
    """Scale the adaptive query execution (AQE) size thresholds down to match the test tables."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where every third row has key 0 and timestamp 0, and the rest are unique in both."""
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS payload", "if(id % 3 = 0, 0, id) AS key"
    )
    return df.withColumn("time", F.timestamp_seconds("key"))


@pytest.fixture
def even(spark) -> DataFrame:
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS key", "timestamp_seconds(id) AS other_time"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def test_only_hot_key_bucket_is_reported_as_skewed(skewed):
    with_nulls_df = skewed.union(skewed.withColumn("key", F.lit(None)))
    assert find_skewed_buckets(with_nulls_df, "key", 100) == [
        skewed.where("key = 0").select(hash_bucket("key")).first()[0]
    ]


def test_tiled_join_balances_partitions_when_both_sides_are_skewed(spark):
    left_df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS one")
    right_df = left_df.withColumnRenamed("one", "other")
    joined_df = tiled_join(left_df, right_df, "key", tile_side=20)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    df = skewed.where("key < 6000").selectExpr("payload", "nullif(key, 1) AS key")
    key_counts_df = df.where("key < 3000").groupBy("key").count()
    assert_same_rows(
        salted_join(df, key_counts_df, "key", how, crowd_rows=100),
        df.join(key_counts_df, "key", how),
    )


def test_salted_join_balances_partitions(skewed, small_cluster):
    assert (
        largest_task_share(salted_join(skewed, skewed.groupBy("key").count(), "key"))
        < 0.2
    )


@pytest.mark.parametrize("hot_side", ["events", "followers"])
def test_interval_join_balances_partitions(skewed, even, small_cluster, hot_side):
    sides = [(skewed, "time"), (even, "other_time")]
    (events_df, start_col), (follow_ups_df, end_col) = (
        sides if hot_side == "events" else sides[::-1]
    )
    follow_ups_df = follow_ups_df.withColumn(
        end_col, F.expr(f"{end_col} + INTERVAL 1 HOUR")
    )
    joined_df = left_interval_join(
        events_df,
        follow_ups_df,
        key="key",
        event_time=start_col,
        follower_time=end_col,
        within=timedelta(days=1),
    )
    assert largest_task_share(joined_df) < 0.2


def test_trailing_aggregates_balance_partitions_for_single_key_burst(
    even, small_cluster
):
    aggregated_df = trailing_aggregates(
        even.withColumn("machine", F.lit("m")),
        keys=["machine"],
        time="key",
        clock=F.col("key"),
        grain=100,
        aggregates=[Count("earlier", "key", span=100_000)],
        lane_rows=1_000,
    )
    assert largest_task_share(aggregated_df) < 0.25
    assert aggregated_df.where("earlier = key").count() == 60_000


def test_range_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0.5 + id * 1e-15, exp(id / 1000)) AS x"
    )
    bucket_sizes_df = (
        with_range_bucket(df, "x", compute_range_boundaries(df, "x"))
        .groupBy("_slice")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 16
