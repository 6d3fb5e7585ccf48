"""Joins between inspections and lab result labels, and match quality metrics."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain.events import MAX_LABEL_DELAY
from linegauge.domain.feeds import (
    INGESTION_TIMESTAMP,
    FEEDS,
    INSPECTION_FEED,
    LABEL,
    LABEL_FEED,
    Feed,
)
from linegauge.domain.training_set import ROW_KEYS
from linegauge.functions.times import to_micros, month_start, time_bucket
from linegauge.operators.quantiles import weighted_quantiles
from linegauge.operators.rolling import Count, trailing_aggregates
from linegauge.operators.rules import fails_any_rule
from linegauge.operators.skew import salted_join, tiled_join
from linegauge.session import run_concurrently
from linegauge.sources.scratch import materialize, new_scratch_path
from linegauge.sources.tables import read_history
from linegauge.streaming.label_join import LabelJoin, count_late_rows, late_rows
from linegauge.streaming.replay import replay_deliveries, get_raw_table
from linegauge.streaming.watermarks import watermark_report

BREAKDOWN_DIMENSIONS = (
    "machine_id",
    "line_id",
    "shift",
    "supplier_id",
    "material_batch_id",
)
_WAIT_MICROS = to_micros(MAX_LABEL_DELAY)


def delayed_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each clean inspection to every label that follows it within 35 days."""
    return read_history(spark, data_dir).events


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events table written by the streaming join once both feeds have ended."""
    label_join = _replay_until_last_delivery(spark, data_dir)
    label_join.finish()
    return label_join.events.read()


def stream_expired_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspections that expired unmatched in the streaming join. Recent ones remain pending."""
    label_join = _replay_until_last_delivery(spark, data_dir)
    label_join.pause()
    return label_join.expired.read_appended().select(*ROW_KEYS, "source_file")


def _replay_until_last_delivery(spark: SparkSession, data_dir: str) -> LabelJoin:
    """Replay both feeds through the join, leaving the last batch for the caller's final run."""
    history = read_history(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "label-join")
    label_join = LabelJoin(
        get_raw_table(spark, scratch_dir, INSPECTION_FEED),
        get_raw_table(spark, scratch_dir, LABEL_FEED),
        scratch_dir,
        counts_held=False,
    )
    for is_last_batch in replay_deliveries(
        {feed: history.raw(feed) for feed in FEEDS}, scratch_dir
    ):
        if not is_last_batch:
            label_join.run()
    return label_join


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows that the batch join includes but that arrived too late for the streaming join, per feed and day."""
    history = read_history(spark, data_dir)
    return count_late_rows(late_rows(history.inspections, history.verdicts))


def stream_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event-time watermark and the rows it retains and drops, per feed and yearly batch."""
    history = read_history(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "watermarks")
    report_tasks = [
        partial(watermark_report, feed, history.raw(feed), f"{scratch_dir}/{feed.name}")
        for feed in FEEDS
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *report_tasks))


def verdict_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels per ingestion month by outcome: matched to an inspection, or the reason for no match.

    To avoid a many-to-many join, each unit is reduced to its first and last valid inspection time per
    `MAX_LABEL_DELAY / 2` bucket, which is enough to tell whether any falls within a label's match window.
    """
    history = read_history(spark, data_dir)
    valid_time = F.when(
        ~fails_any_rule(INSPECTION_FEED.rules), F.unix_micros("timestamp")
    ).alias("time")
    inspection_times_df = (
        INSPECTION_FEED.typed(history.inspections)
        .select("unit_id", valid_time)
        .groupBy("unit_id", time_bucket(F.col("time"), MAX_LABEL_DELAY / 2))
        .agg(F.array(F.min("time"), F.max("time")).alias("times"))
        .groupBy("unit_id")
        .agg(F.flatten(F.collect_list("times")).alias("times"))
    )
    outcome_sql = f"""CASE
        WHEN exists(times, time -> dated - time BETWEEN 1 AND {_WAIT_MICROS}) THEN 'matched'
        WHEN dated - array_min(times) > {_WAIT_MICROS} THEN 'too_late'
        WHEN array_min(times) IS NOT NULL THEN 'too_early'
        WHEN times IS NOT NULL THEN 'inspection_quarantined'
        ELSE 'unknown_unit'
    END AS outcome"""
    ingestion_month = month_start(INGESTION_TIMESTAMP).alias("month_start")
    valid_labels_df = history.clean_verdicts.select(
        "unit_id", ingestion_month, F.unix_micros(LABEL_FEED.event_time).alias("dated")
    )
    return (
        salted_join(valid_labels_df, inspection_times_df, "unit_id", "left")
        .selectExpr("month_start", outcome_sql)
        .union(
            LABEL_FEED.rejected(history.verdicts).select(
                ingestion_month, F.lit("invalid")
            )
        )
        .groupBy("month_start", "outcome")
        .agg(F.count("*").alias("verdict_rows"))
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspections per month that are labelled, have multiple or conflicting labels, or are pending or expired.

    Labels are counted in a forward-looking window from each inspection to avoid a many-to-many join.
    """
    history = read_history(spark, data_dir)
    ingestion_times_df = history.inspections.select(INGESTION_TIMESTAMP).union(
        history.verdicts.select(INGESTION_TIMESTAMP)
    )
    latest_ingestion_micros = ingestion_times_df.select(
        F.unix_micros(F.max(INGESTION_TIMESTAMP))
    ).scalar()
    labels_df = history.clean_verdicts.selectExpr(
        "unit_id",
        "label_available_date AS timestamp",
        f"if({LABEL} = 0, true, NULL) AS sound",
        f"if({LABEL} = 1, true, NULL) AS defective",
    )
    label_counts_df = trailing_aggregates(
        history.clean_inspections.select("unit_id", "timestamp").unionByName(
            labels_df, allowMissingColumns=True
        ),
        keys=["unit_id"],
        time="timestamp",
        clock=-F.unix_micros("timestamp"),
        grain=to_micros(timedelta(minutes=1)),
        aggregates=[
            Count("zeros", "sound", _WAIT_MICROS),
            Count("ones", "defective", _WAIT_MICROS),
        ],
        at_instant=[
            F.expr("count_if(sound IS NULL AND defective IS NULL) AS inspections")
        ],
    )
    conditions = {
        "inspection_rows": "true",
        "labelled_rows": "zeros + ones > 0",
        "multi_verdict_rows": "zeros + ones > 1",
        "conflicting_rows": "zeros > 0 AND ones > 0",
        "waiting_rows": "zeros + ones = 0 AND still_due",
        "expired_rows": "zeros + ones = 0 AND NOT still_due",
    }
    return (
        label_counts_df.filter("inspections > 0")
        .withColumn(
            "still_due",
            F.unix_micros("timestamp") + _WAIT_MICROS >= latest_ingestion_micros,
        )
        .groupBy(month_start("timestamp").alias("month_start"))
        .agg(
            *(
                F.expr(f"sum(if({condition}, inspections, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def defect_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confirmed defect rate per machine, line, shift, supplier and material batch."""
    return (
        read_history(spark, data_dir)
        .events.unpivot(LABEL, list(BREAKDOWN_DIMENSIONS), "dimension", "group_value")
        .groupBy("dimension", "group_value")
        .agg(
            F.count("*").alias("event_rows"),
            F.count(LABEL).alias("labelled_rows"),
            F.count_if(F.col(LABEL) == 1).alias("defective_rows"),
        )
        .withColumn("defect_rate", F.try_divide("defective_rows", "labelled_rows"))
    )


def label_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quantiles of the uncapped label delay in days, to check whether the 35-day limit is enough.

    Each inspection is paired with every later label for its unit. Duplicates are collapsed into weights before
    the join, and the delays are aggregated directly into sketches without being shuffled.
    """
    history = read_history(spark, data_dir)

    def count_by_unit_and_time(
        feed: Feed, time_column: str, count_column: str
    ) -> DataFrame:
        grouped = feed.clean(history.raw(feed)).groupBy(
            "unit_id", F.unix_micros(feed.event_time).alias(time_column)
        )
        return materialize(grouped.agg(F.count("*").alias(count_column)), "instants")

    count_dfs = run_concurrently(
        spark,
        partial(count_by_unit_and_time, INSPECTION_FEED, "inspected", "inspections"),
        partial(count_by_unit_and_time, LABEL_FEED, "dated", "verdicts"),
    )
    delays_df = (
        tiled_join(*count_dfs, "unit_id")
        .filter("dated > inspected")
        .withColumn("month_start", month_start(F.timestamp_micros("inspected")))
        .selectExpr(
            "month_start",
            "dated - inspected AS value",
            "inspections * verdicts AS weight",
        )
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    count_conditions = {"pair_count": "true", "over_35_days": f"value > {_WAIT_MICROS}"}
    micros_per_day = to_micros(timedelta(days=1))
    return weighted_quantiles(
        delays_df, ["month_start"], probabilities, count_conditions
    ).selectExpr(
        "month_start",
        *count_conditions,
        *(f"{name} / {micros_per_day} AS {name}_days" for name in probabilities),
        f"max_value / {micros_per_day} AS max_days",
    )
