"""Monitoring metrics: feature drift, prediction drift, and model performance once labels arrive.

Drift is computed on rows whose `month_start` is null for the baseline; see `combine_baseline_and_live`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.domain.features import FEATURES, FLOAT_FEATURES, VIBRATION_RATIO
from linegauge.domain.feeds import LABEL, SENSOR_COLUMNS
from linegauge.functions.sql_text import finite_or_null, quoted, text_literal
from linegauge.functions.times import month_start
from linegauge.operators.curves import exact_areas
from linegauge.operators.decisions import confusion_counts, with_weighted_metrics
from linegauge.operators.drift import ks_distances, total_variation_distances
from linegauge.session import run_concurrently

CATEGORICAL_COLUMNS = ("line_id", "shift", "supplier_id")

# The epsilon in the ratio's denominator makes its trailing digits track the vibration level, not a real spike.
_RATIO_DECIMALS = 5


def combine_baseline_and_live(baseline: DataFrame, live: DataFrame) -> DataFrame:
    """Union baseline and live rows on their common columns, setting `month_start` for live rows only."""
    common_columns = [name for name in live.columns if name in baseline.columns]
    live_with_month = live.select(
        *common_columns, month_start("timestamp").alias("month_start")
    )
    return live_with_month.unionByName(
        baseline.select(common_columns), allowMissingColumns=True
    )


def assign_periods_by_baseline_year(df: DataFrame, year: int) -> DataFrame:
    """Like `combine_baseline_and_live`, in a single scan of one table: `year` is the baseline, later rows are live."""
    live_month = F.when(F.year("timestamp") > year, month_start("timestamp"))
    return df.filter(f"timestamp >= TIMESTAMP '{year}-01-01'").withColumn(
        "month_start", live_month
    )


def compute_numeric_drift(
    df: DataFrame, columns: Sequence[str] = SENSOR_COLUMNS
) -> DataFrame:
    """Compute `ks_distances` for numeric columns, per `column_name` and month.

    Computed features are compared in single precision, so that equal means tie regardless of summation order.
    """
    unpivoted = (
        df.selectExpr(
            "month_start",
            *(f"{finite_or_null(name)} AS {quoted(name)}" for name in columns),
        )
        .unpivot("month_start", list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
    )
    is_computed = f"column_name IN ({', '.join(map(text_literal, FLOAT_FEATURES))})"
    tie_key = f"if({is_computed} AND abs(float(value)) < float('inf'), double(float(value)), value)"
    return ks_distances(unpivoted, ["column_name"], "month_start", tie_key)


def compute_categorical_drift(df: DataFrame) -> DataFrame:
    """Compute `total_variation_distances` for `CATEGORICAL_COLUMNS`, per `column_name` and month."""
    unpivoted = df.unpivot(
        "month_start", list(CATEGORICAL_COLUMNS), "column_name", "value"
    )
    return total_variation_distances(unpivoted, ["column_name"], "month_start")


def _select_valid_scores(scores: DataFrame) -> DataFrame:
    """Filter out failed predictions and rename columns to match the metric operators."""
    valid_scores = scores.filter(
        "prob_defective BETWEEN 0 AND 1 AND prediction IN (0, 1)"
    )
    return valid_scores.withColumnsRenamed({LABEL: "label", "prob_defective": "score"})


def compute_score_drift(df: DataFrame) -> DataFrame:
    """Compute score `ks_distances` and the positive prediction rate, per model version and month."""
    valid_scores = _select_valid_scores(df)
    flagged_rates = valid_scores.groupBy("model_version", "month_start").agg(
        F.avg("prediction").alias("rate")
    )
    baseline = flagged_rates.filter("month_start IS NULL").selectExpr(
        "model_version", "rate AS baseline_flagged_rate"
    )
    return (
        ks_distances(
            valid_scores.withColumnRenamed("score", "value"),
            ["model_version"],
            "month_start",
        )
        .join(
            flagged_rates.withColumnRenamed("rate", "month_flagged_rate"),
            ["model_version", "month_start"],
        )
        .join(baseline, "model_version")
    )


def compute_monthly_performance(scores: DataFrame) -> DataFrame:
    """Compute scored, labelled and defective row counts, AUC-PR and weighted F1, per model version and month."""
    group_keys = ["model_version", "month_start"]
    valid_scores = _select_valid_scores(scores).withColumn(
        "month_start", month_start("timestamp")
    )
    auc = exact_areas(valid_scores.filter("label IN (0, 1)"), group_keys)
    return (
        with_weighted_metrics(confusion_counts(valid_scores, group_keys))
        .join(auc, group_keys, "left")
        .selectExpr(
            *group_keys,
            "row_count + unlabelled AS scored_rows",
            "row_count AS labelled_rows",
            "tp + fn AS defective_rows",
            "auc_pr",
            "f1",
        )
    )


@dataclass(frozen=True)
class AlertLimits:
    """Thresholds that restrict alerts to changes that are both large and unlikely to be sampling noise."""

    distance: float = 0.1
    false_alarm_rate: float = 0.001
    auc_pr_drop: float = 0.05
    fewest_defects: int = 30

    def distance_limit(self) -> Column:
        """Return the larger of `distance` and the Kolmogorov-Smirnov critical value for the sample sizes."""
        factor = math.sqrt(-math.log(self.false_alarm_rate / 2) / 2)
        return F.greatest(
            F.lit(self.distance),
            factor * F.expr("sqrt(1 / baseline_rows + 1 / period_rows)"),
        )

    def drop_limit(self) -> Column:
        """Return the AUC-PR drop threshold, or null (no alert) for months with too few confirmed defects."""
        return F.when(F.col("defective_rows") >= self.fewest_defects, self.auc_pr_drop)


def compute_drift_signals(
    *,
    readings: DataFrame,
    features: DataFrame,
    categories: DataFrame,
    scores: DataFrame,
    limits: AlertLimits,
) -> DataFrame:
    """Return the `distance` from the baseline, `alert_limit` and `alert` per month and monitored quantity.

    The sensor `readings`, machine `features`, `categories` and one model's logged `scores` must all be in
    the format returned by `combine_baseline_and_live`.
    """

    def build_signal(
        name: str, df: DataFrame, subject: str, distance: str, threshold: Column
    ) -> DataFrame:
        signal_df = df.selectExpr(
            "*",
            f"'{name}' AS signal",
            f"{subject} AS subject",
            f"{distance} AS distance",
        )
        return signal_df.select(
            "month_start",
            "signal",
            "subject",
            "distance",
            threshold.alias("alert_limit"),
        )

    def compute_performance() -> DataFrame:
        labelled_scores = _select_valid_scores(scores).filter(
            "month_start IS NULL AND label IN (0, 1)"
        )
        baseline = exact_areas(labelled_scores, ["model_version"]).selectExpr(
            "model_version", "auc_pr AS baseline_auc_pr"
        )
        return compute_monthly_performance(
            scores.filter("month_start IS NOT NULL")
        ).join(baseline, "model_version")

    drift_threshold = limits.distance_limit()
    features = features.withColumn(
        VIBRATION_RATIO, F.round(VIBRATION_RATIO, _RATIO_DECIMALS)
    )
    signals = run_concurrently(
        scores.sparkSession,
        lambda: build_signal(
            "feature",
            compute_numeric_drift(readings),
            "column_name",
            "ks_distance",
            drift_threshold,
        ),
        lambda: build_signal(
            "feature",
            compute_numeric_drift(features, FEATURES),
            "column_name",
            "ks_distance",
            drift_threshold,
        ),
        lambda: build_signal(
            "feature",
            compute_categorical_drift(categories),
            "column_name",
            "tv_distance",
            drift_threshold,
        ),
        lambda: build_signal(
            "prediction",
            compute_score_drift(scores),
            "'prob_defective'",
            "ks_distance",
            drift_threshold,
        ),
        lambda: build_signal(
            "performance",
            compute_performance(),
            "'auc_pr'",
            "baseline_auc_pr - auc_pr",
            limits.drop_limit(),
        ),
    )
    return reduce(DataFrame.union, signals).withColumn(
        "alert", F.expr("(distance > alert_limit) IS TRUE")
    )
