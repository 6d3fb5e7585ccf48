"""Data quality reports on rejected records and rule violations."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain.feeds import (
    INGESTION_TIMESTAMP,
    FEEDS,
    INSPECTION_DOMAIN_RULES,
    INSPECTION_FEED,
    SENSOR_RANGES,
    LABEL_DOMAIN_RULES,
    Feed,
)
from linegauge.functions.sql_text import finite_or_null
from linegauge.operators.per_column import aggregate_per_column
from linegauge.operators.rules import (
    Rule,
    fails_any_rule,
    failed_rule_names,
    filter_invalid_rows,
    rule_counts,
)
from linegauge.sources.scratch import new_scratch_path
from linegauge.sources.tables import read_history, read_rules, read_table
from linegauge.streaming.replay import replay_deliveries, get_raw_table
from linegauge.streaming.runtime import run_available_now
from linegauge.streaming.validation import StreamValidator


def _union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[Feed, DataFrame], DataFrame],
) -> DataFrame:
    """Apply `report_fn` to each feed's typed rows, including invalid ones, and union the results."""
    history = read_history(spark, data_dir)
    return reduce(
        DataFrame.union,
        (report_fn(feed, feed.typed(history.raw(feed))) for feed in FEEDS),
    )


def rules_by_tag(spark: SparkSession, data_dir: str, tag: str = "trial") -> DataFrame:
    """Return the inspections that each rule with `tag` would reject, as a dry run for proposed rules."""
    rules = read_rules(spark, data_dir, tag)
    invalid_df = filter_invalid_rows(
        INSPECTION_FEED.typed(read_table(spark, data_dir, "inspections")), rules
    )
    rule_name = F.explode(failed_rule_names(rules)).alias("rule_name")
    return invalid_df.select(
        rule_name, "unit_id", "machine_id", "timestamp", "source_file"
    )


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each catalogue rule in both feeds."""

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        return rule_counts(df, read_rules(spark, data_dir, feed.name)).selectExpr(
            "rule_name",
            f"'{feed.name}' AS tag",
            "passed_rows",
            "failed_rows",
            "try_divide(100 * passed_rows, passed_rows + failed_rows) AS pass_pct",
        )

    return _union_feed_reports(spark, data_dir, build_report)


def stream_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and count passed and failed rows per rule and ingestion date."""
    history = read_history(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "rule-counts")
    validators = [
        StreamValidator(feed, get_raw_table(spark, scratch_dir, feed), scratch_dir)
        for feed in FEEDS
    ]
    writers = [
        validator.counts_sink(read_rules(spark, data_dir, validator.feed.name))
        for validator in validators
    ]
    for _ in replay_deliveries(
        {feed: history.raw(feed) for feed in FEEDS}, scratch_dir, stateful=False
    ):
        run_available_now(*writers)
    counts = [
        validator.daily_counts().withColumn("tag", F.lit(validator.feed.name))
        for validator in validators
    ]
    return reduce(DataFrame.union, counts).select(
        "rule_name", "ingestion_date", "tag", "passed_rows", "failed_rows"
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined record from both feeds with its failed rules and source file."""

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        rules = read_rules(spark, data_dir, feed.name)
        return (
            filter_invalid_rows(df, rules)
            .withColumn("broken", failed_rule_names(rules))
            .selectExpr(
                f"'{feed.name}' AS feed",
                "unit_id",
                f"{feed.event_time} AS event_time",
                INGESTION_TIMESTAMP,
                "source_file",
                "bigint(size(broken)) AS failed_count",
                "array_join(broken, ',') AS failed_rules",
            )
        )

    return _union_feed_reports(spark, data_dir, build_report)


def quarantine_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's failure rate by machine and by supplier for root cause analysis."""
    stacked_df = INSPECTION_FEED.typed(
        read_table(spark, data_dir, "inspections")
    ).selectExpr(
        "*",
        "stack(2, 'machine_id', machine_id, 'supplier_id', supplier_id) AS (dimension, group_value)",
    )
    counts = rule_counts(
        stacked_df,
        read_rules(spark, data_dir, INSPECTION_FEED.name),
        by=["dimension", "group_value"],
    )
    return counts.filter("failed_rows > 0").selectExpr(
        "* EXCEPT (passed_rows)",
        "passed_rows + failed_rows AS group_rows",
        "failed_rows / (passed_rows + failed_rows) AS failure_rate",
    )


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's null, NaN, below-range, above-range and in-range counts, and its finite min and max."""
    ranges = {reading: (low, high) for _, reading, low, high in SENSOR_RANGES}

    def build_agg_exprs(reading: str) -> dict[str, str]:
        low, high = ranges[reading]
        return {
            "null_rows": f"count_if({reading} IS NULL)",
            "nan_rows": f"count_if(isnan({reading}))",
            "below_rows": f"count_if({reading} < {low})",
            "above_rows": f"count_if({reading} > {high}) - count_if(isnan({reading}))",
            "in_range_rows": f"count_if({reading} BETWEEN {low} AND {high})",
            "min_value": f"min({finite_or_null(reading)})",
            "max_value": f"max({finite_or_null(reading)})",
        }

    inspections = read_table(spark, data_dir, "inspections")
    return aggregate_per_column(
        inspections, list(ranges), build_agg_exprs
    ).withColumnRenamed("column_name", "reading")


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that violate a code list or the machine name format, with counts and first and last seen times."""

    def find_violations(df: DataFrame, domain_rules: dict[str, Rule]) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', string({column}), {rule.failure}"
            for column, rule in domain_rules.items()
        )
        return (
            filter_invalid_rows(df, list(domain_rules.values()))
            .selectExpr(
                INGESTION_TIMESTAMP,
                f"stack({len(domain_rules)}, {stack_args}) AS (column_name, bad_value, offends)",
            )
            .filter("offends")
        )

    history = read_history(spark, data_dir)
    return (
        find_violations(history.inspections, INSPECTION_DOMAIN_RULES)
        .union(find_violations(history.verdicts, LABEL_DOMAIN_RULES))
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min(INGESTION_TIMESTAMP).alias("first_seen"),
            F.max(INGESTION_TIMESTAMP).alias("last_seen"),
        )
    )


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and quarantined row counts, event time range and last ingestion time per source file."""

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        return df.groupBy(F.lit(feed.name).alias("feed"), "source_file").agg(
            F.count("*").alias("row_count"),
            F.count_if(fails_any_rule(feed.rules)).alias("quarantined_rows"),
            F.min(feed.event_time).alias("first_event_time"),
            F.max(feed.event_time).alias("last_event_time"),
            F.max(INGESTION_TIMESTAMP).alias("last_ingested"),
        )

    return _union_feed_reports(spark, data_dir, build_report)
