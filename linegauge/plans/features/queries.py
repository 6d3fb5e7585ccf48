"""Machine feature table queries, feature serving and incremental updates."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain.features import FEATURE_KEY, FEATURES, VIBRATION_RATIO
from linegauge.domain.feeds import INSPECTION_FEED
from linegauge.domain.periods import PREVIOUS_REFRESH_DATES, LAST_REFRESH_DATE
from linegauge.domain.serving import ServingTable
from linegauge.jobs.feature_merge import IncrementalFeatures
from linegauge.operators.changes import build_change_feed
from linegauge.sources.scratch import materialize, new_scratch_path
from linegauge.sources.tables import read_history, read_table
from linegauge.sources.versioned import VersionedTable
from linegauge.streaming.machine_state import MachineState
from linegauge.streaming.replay import replay_deliveries, get_raw_table


def feature_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (machine, timestamp) keys shared by multiple events, which the feature table must deduplicate."""
    unit_counts_df = (
        read_history(spark, data_dir).events.groupBy(*FEATURE_KEY, "unit_id").count()
    )
    return (
        unit_counts_df.groupBy(*FEATURE_KEY)
        .agg(F.sum("count").alias("event_rows"), F.count("*").alias("distinct_units"))
        .filter("event_rows > 1")
    )


def machine_degradation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate degradation indicators per machine and day: vibration spikes, vibration level and tool wear."""
    return (
        read_history(spark, data_dir)
        .features.groupBy("machine_id", F.to_date("timestamp").alias("work_date"))
        .agg(
            F.count("*").alias("feature_rows"),
            F.max(VIBRATION_RATIO).alias("peak_ratio"),
            F.avg(VIBRATION_RATIO).alias("mean_ratio"),
            F.avg("avg_vibration_24h").alias("mean_vibration_24h"),
            F.max("max_vibration_8h").alias("peak_vibration"),
            F.max("max_tool_wear_1h").alias("peak_tool_wear"),
        )
    )


def feature_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after three incremental merges, with the run that last changed each row."""
    history = read_history(spark, data_dir)
    table = IncrementalFeatures(spark, new_scratch_path(spark, "feature-merge"))
    for run_number, (since, before) in enumerate(
        pairwise([None, *PREVIOUS_REFRESH_DATES, None]), start=1
    ):
        table.merge(run_number, history.ingested(since, before))
    return table.read()


def stream_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's latest features, updated using only the inspection stream."""
    scratch_dir = new_scratch_path(spark, "machine-state")
    state = MachineState(
        get_raw_table(spark, scratch_dir, INSPECTION_FEED), scratch_dir
    )
    for _ in replay_deliveries(
        {INSPECTION_FEED: read_table(spark, data_dir, "inspections")}, scratch_dir
    ):
        state.run()
    return state.serving.read().drop("publish_no")
