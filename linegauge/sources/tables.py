"""Readers for the input tables, each stored in the data folder as a file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain.feeds import INSPECTION_FEED, LABEL_FEED
from linegauge.domain.history import History
from linegauge.operators.rules import Rule
from linegauge.session import configure
from linegauge.sources.small import collect_bounded

# Explicit schemas avoid inference from file footers, and read timezone-naive timestamps as UTC instants.
SCHEMAS = {
    "inspections": INSPECTION_FEED.raw_schema,
    "lab_verdicts": LABEL_FEED.raw_schema,
    "landing_lines": "file_name STRING, line_no BIGINT, feed STRING, landed_at TIMESTAMP, body STRING",
    "scored_units": """unit_id STRING, machine_id STRING, timestamp TIMESTAMP, is_defective BIGINT,
        prediction BIGINT, prob_defective DOUBLE, model_version BIGINT, inference_timestamp TIMESTAMP""",
    "feature_requests": "request_id BIGINT, machine_id STRING, requested_at TIMESTAMP",
    "quality_rules": "rule_name STRING, predicate STRING, tag STRING",
    "model_versions": """model_version BIGINT, model_alias STRING, reg_param DOUBLE, elastic_net_param DOUBLE,
        max_iter BIGINT, threshold DOUBLE, intercept DOUBLE, registered_at TIMESTAMP""",
    "model_terms": "model_version BIGINT, feature STRING, fill_value DOUBLE, scale DOUBLE, coefficient DOUBLE",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. This also applies `configure` to the session."""
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> History:
    """Read the full history of both feeds."""
    return History(
        read_table(spark, data_dir, "inspections"),
        read_table(spark, data_dir, "lab_verdicts"),
    )


def read_rules(spark: SparkSession, data_dir: str, tag: str) -> list[Rule]:
    """Read the rules with the given tag from the rule catalogue."""
    rules_df = read_table(spark, data_dir, "quality_rules").filter(F.col("tag") == tag)
    return [
        Rule(*row)
        for row in sorted(
            collect_bounded(rules_df.select("rule_name", "predicate"), "rules")
        )
    ]
