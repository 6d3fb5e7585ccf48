import math
from datetime import date, datetime

import pytest

from linegauge.domain.periods import INITIAL_SPLIT_WINDOWS
from linegauge.operators.changes import (
    build_change_feed,
    get_rows_to_upsert,
    get_latest_per_key,
)
from linegauge.operators.splits import SPLITS, SplitWindows
from linegauge.sources.small import create_small_df


def test_splits_include_full_end_date_unless_stop_at_midnight_is_set(spark):
    expected = [
        (datetime(2019, 12, 30, 23, 59, 59, 999999), "unused", "unused"),
        (datetime(2019, 12, 31), "train", "train"),
        (datetime(2022, 12, 31), "train", "train"),
        (datetime(2022, 12, 31, 23, 59, 59, 999999), "train", "unused"),
        (datetime(2023, 1, 1), "validation", "validation"),
        (datetime(2023, 12, 31, 10), "validation", "unused"),
        (datetime(2024, 1, 1), "test", "test"),
    ]
    df = create_small_df(spark, [row[:1] for row in expected], "timestamp TIMESTAMP")
    split_cols = INITIAL_SPLIT_WINDOWS.split_name(), INITIAL_SPLIT_WINDOWS.split_name(
        stop_at_midnight=True
    )
    assert df.select("timestamp", *split_cols).collect() == expected
    assert df.filter(INITIAL_SPLIT_WINDOWS.in_mode("train_val")).count() == 5
    assert SplitWindows.rolling(None).assign(df).count() == 0


def test_rolling_windows_clamp_to_month_end():
    windows = SplitWindows.rolling(date(2024, 2, 29), date(2024, 6, 1))
    assert [windows.bounds(split) for split in SPLITS] == [
        (date(2020, 2, 28), date(2023, 2, 28)),
        (date(2023, 3, 1), date(2024, 2, 29)),
        (date(2024, 3, 1), date(2024, 6, 1)),
    ]


def test_unknown_training_mode_raises():
    with pytest.raises(ValueError, match="unknown training mode"):
        INITIAL_SPLIT_WINDOWS.in_mode("everything")


def test_change_detection_ignores_float_noise_but_detects_null_changes(spark):
    unchanged_rows = [("null", None), ("nan", math.nan)]
    old_rows = [
        *unchanged_rows,
        ("noise", 0.3),
        ("gone", 1.0),
        ("moved", 1.0),
        ("emptied", 1.0),
    ]
    new_rows = [
        *unchanged_rows,
        ("noise", 0.1 + 0.2),
        ("new", None),
        ("moved", 1.001),
        ("emptied", None),
    ]
    old_df, new_df = (
        create_small_df(spark, rows, "k STRING, x DOUBLE")
        for rows in (old_rows, new_rows)
    )
    assert set(build_change_feed(old_df, new_df, ["k"]).collect()) == {
        ("gone", "delete", 1.0),
        ("new", "insert", None),
        ("moved", "update_before", 1.0),
        ("moved", "update_after", 1.001),
        ("emptied", "update_before", 1.0),
        ("emptied", "update_after", None),
    }
    assert set(get_rows_to_upsert(old_df, new_df, ["k"]).collect()) == {
        ("new", None),
        ("moved", 1.001),
        ("emptied", None),
    }


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = create_small_df(
        spark,
        [(1.0, "a", 1), (None, "a", 2), (3.0, "b", 1)],
        "x DOUBLE, k STRING, time INT",
    )
    assert set(get_latest_per_key(df, ["k"], "time").collect()) == {
        (None, "a", 2),
        (3.0, "b", 1),
    }
