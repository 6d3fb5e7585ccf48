from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from linegauge.domain.drift import compute_numeric_drift
from linegauge.jobs.monitoring import retrain_on_alert
from linegauge.sources.small import create_small_df
from linegauge.sources.versioned import VersionedTable
from tests.support.records import inspection


def make_monthly_inspections(month: int, minutes_apart: int, **overrides) -> list[dict]:
    """Build four inspection records for every other day of the month."""
    times = [
        datetime(2024, month, day, *divmod(n * minutes_apart, 60))
        for day in range(2, 28, 2)
        for n in range(4)
    ]
    return [inspection(f"{time}", time, **overrides) for time in times]


def test_alert_is_retried_after_failed_retrain_and_does_not_suppress_others_in_same_month(
    spark, folder
):
    checks_table = VersionedTable(spark, folder)
    retrain = Mock(
        return_value=create_small_df(
            spark, [(0.9, True)], "challenger_auc_pr DOUBLE, promoted BOOLEAN"
        )
    )

    def make_alerts_df(*subjects: str):
        rows = [(date(2025, 1, 1), "feature", subject, True) for subject in subjects]
        return create_small_df(
            spark,
            rows,
            "month_start DATE, signal STRING, subject STRING, alert BOOLEAN",
        )

    with pytest.raises(OSError):
        retrain_on_alert(
            make_alerts_df("vibration"), checks_table, Mock(side_effect=OSError)
        )
    assert checks_table.read().select("subject", "alert", "retrained").collect() == [
        ("vibration", True, False)
    ]
    call_counts = []
    for subjects in (["vibration"], ["vibration"], ["vibration", "supplier_id"]):
        retrain_on_alert(make_alerts_df(*subjects), checks_table, retrain)
        call_counts.append(retrain.call_count)
    assert call_counts == [1, 1, 2]


def test_numeric_drift_preserves_mean_precision_and_large_values_but_ks_ignores_rounding_error(
    spark,
):
    month = date(2025, 1, 1)
    rows = [(None, 0.1 + 0.2), (None, 1e300), (month, 0.3), (month, 1e300)]
    df = create_small_df(spark, rows, "month_start DATE, stddev_cycle_time_8h DOUBLE")
    df = df.withColumn("avg_vibration_1h", F.lit(1 + 2**-40))
    drift_by_column = {
        row.column_name: row
        for row in compute_numeric_drift(df, df.columns[1:]).collect()
    }
    stddev_drift = drift_by_column["stddev_cycle_time_8h"]
    assert (
        stddev_drift.period_rows,
        stddev_drift.period_mean,
        stddev_drift.ks_distance,
    ) == (2, 5e299, 0)
    assert drift_by_column["avg_vibration_1h"].baseline_mean == 1 + 2**-40
