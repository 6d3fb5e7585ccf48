"""Left interval join of events to followers: later rows with the same key, within a time limit."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.functions.times import to_micros, time_bucket
from linegauge.operators.skew import SKEW_THRESHOLD_ROWS, find_skewed_buckets

# Wider buckets replicate fewer followers into a second bucket, but compare more rows per repeated key.
_INTERVALS_PER_BUCKET = 4


def event_bucket(event_time: str, within: timedelta) -> Column:
    return time_bucket(F.unix_micros(event_time), within * _INTERVALS_PER_BUCKET)


def candidate_event_buckets(follower_time: str, within: timedelta) -> Column:
    """Return the one or two `event_bucket` values that can contain a follower's matching events."""
    follower_micros = F.unix_micros(follower_time)
    bucket_width = within * _INTERVALS_PER_BUCKET
    return F.sequence(
        time_bucket(follower_micros - to_micros(within), bucket_width),
        time_bucket(follower_micros, bucket_width),
    )


def left_interval_join(
    events_df: DataFrame,
    followers_df: DataFrame,
    *,
    key: str,
    event_time: str,
    follower_time: str,
    within: timedelta,
    crowd_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Left join events to followers on `key` where `event_time < follower_time <= event_time + within`.

    Unmatched events appear once, with nulls. Unmatched followers are dropped. Apart from the
    key, the two sides must not share column names.

    The join key includes a time bucket, so rows with a repeated key are only compared with rows
    close in time. Adaptive query execution (AQE) splits skewed partitions on the event side. It
    cannot split the null-supplying side of an outer join, so when the followers have a hot key, the
    result is the union of an inner join and a left anti join, both of which AQE can split.
    """
    output_cols = [
        *events_df.columns,
        *(name for name in followers_df.columns if name != key),
    ]
    event_micros = F.unix_micros(event_time)
    follower_micros = F.unix_micros(follower_time)
    candidate_buckets = candidate_event_buckets(follower_time, within)
    join_condition = [
        F.col(key) == F.col("_key"),
        event_bucket(event_time, within) == F.col("_bucket"),
        (follower_micros - event_micros).between(1, to_micros(within)),
    ]

    def join_to_events(right_df: DataFrame, how: str) -> DataFrame:
        bucketed_df = right_df.withColumnRenamed(key, "_key").withColumn(
            "_bucket", F.explode(candidate_buckets)
        )
        # Force a sort-merge join: Spark underestimates column-pruned compressed files and could broadcast millions of rows.
        return events_df.join(bucketed_df.hint("merge"), join_condition, how)

    if not find_skewed_buckets(followers_df, key, crowd_rows):
        return join_to_events(followers_df, "left").select(output_cols)

    # An interval that contains any follower in a shorter time bucket also contains that bucket's first or last.
    endpoints_df = (
        followers_df.groupBy(key, time_bucket(follower_micros, within / 2))
        .agg(F.array(F.min(follower_time), F.max(follower_time)).alias("_ends"))
        .select(key, F.explode(F.array_distinct("_ends")).alias(follower_time))
    )
    return (
        join_to_events(followers_df, "inner")
        .unionByName(
            join_to_events(endpoints_df, "left_anti"), allowMissingColumns=True
        )
        .select(output_cols)
    )
