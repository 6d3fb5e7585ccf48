"""Drift and model performance monitoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain import drift
from linegauge.domain.features import FEATURES
from linegauge.domain.feeds import LABEL, SENSOR_COLUMNS
from linegauge.domain.periods import BASELINE_YEAR, INITIAL_SPLIT_WINDOWS
from linegauge.jobs.monitoring import retrain_on_alert
from linegauge.operators.splits import SplitWindows
from linegauge.sources.scratch import materialize, new_scratch_path
from linegauge.sources.tables import read_history, read_table


def _assign_drift_periods(df: DataFrame) -> DataFrame:
    return drift.assign_periods_by_baseline_year(df, BASELINE_YEAR)


def _build_drift_report(drift_df: DataFrame, column_alias: str) -> DataFrame:
    return drift_df.selectExpr(
        "month_start",
        f"column_name AS {column_alias}",
        "baseline_rows AS baseline_values",
        "period_rows AS month_values",
        "baseline_mean",
        "period_mean AS month_mean",
        "ks_distance",
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly drift of each sensor reading against the baseline year."""
    inspections = read_history(spark, data_dir).clean_inspections
    return _build_drift_report(
        drift.compute_numeric_drift(_assign_drift_periods(inspections)), "reading"
    )


def machine_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling machine feature drift against the baseline year, the earliest indicator of machine wear."""
    features = read_history(spark, data_dir).features
    return _build_drift_report(
        drift.compute_numeric_drift(_assign_drift_periods(features), FEATURES),
        "feature",
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly drift of the line, shift and supplier distributions against the baseline year."""
    return drift.compute_categorical_drift(
        _assign_drift_periods(read_history(spark, data_dir).clean_inspections)
    ).selectExpr(
        "month_start",
        "column_name",
        "baseline_rows",
        "period_rows AS month_rows",
        "tv_distance",
        "rising_value",
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's score drift against the baseline year. No labels are required."""
    return drift.compute_score_drift(
        _assign_drift_periods(read_table(spark, data_dir, "scored_units"))
    ).selectExpr(
        "model_version",
        "month_start",
        "baseline_rows",
        "period_rows AS month_rows",
        "baseline_mean AS baseline_mean_probability",
        "period_mean AS month_mean_probability",
        "baseline_flagged_rate",
        "month_flagged_rate",
        "ks_distance",
    )


def performance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly AUC-PR and F1 for each model version from the lab labels received so far."""
    return drift.compute_monthly_performance(
        read_table(spark, data_dir, "scored_units")
    )
