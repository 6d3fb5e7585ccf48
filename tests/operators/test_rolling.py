import math
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linegauge.domain.features import compute_rolling_features
from linegauge.domain.feeds import INSPECTION_FEED
from linegauge.operators.frame_merge import WindowFrame, merge_frames
from linegauge.operators.rolling import (
    Count,
    StdDev,
    Maximum,
    Mean,
    trailing_aggregates,
)
from linegauge.sources.small import create_small_df
from tests.support.records import day, inspection, raw_rows

AGGREGATES = [
    Count("n", "x", 20),
    Mean("mean", "x", 60),
    Maximum("top", "x", 20),
    StdDev("spread", "x", 40),
]


def collect_rolling_features(spark, readings: list[tuple]) -> list:
    records = [
        inspection("u", time, vibration_mm_s=vibration, cycle_time_s=cycle_time)
        for time, vibration, cycle_time in readings
    ]
    return (
        compute_rolling_features(
            INSPECTION_FEED.clean(raw_rows(spark, INSPECTION_FEED, records))
        )
        .orderBy("timestamp")
        .collect()
    )


def test_window_frames_include_lower_bound_and_exclude_current_millisecond(spark):
    times = [
        day(0),
        *[day(0, hours=1)] * 2,
        day(0, hours=1, microseconds=999),
        day(0, hours=1, milliseconds=1),
    ]
    readings = [(time, x, x) for time, x in zip(times, [2.0, 4.0, 6.0, 8.0, 5.0])]
    rows = collect_rolling_features(spark, [*readings, (day(0, hours=3), 1.0, 1.0)])
    assert [row.count_units_1h for row in rows] == [0, 1, 1, 3, 0]
    assert [row.avg_vibration_1h for row in rows] == [None, 2, 2, 6, None]
    assert [row.count_units_8h for row in rows] == [0, 1, 1, 4, 5]
    assert [row.max_vibration_8h for row in rows] == [None, 2, 2, 8, 8]
    assert [row.stddev_cycle_time_8h for row in rows] == pytest.approx(
        [None, None, None, (20 / 3) ** 0.5, 5**0.5]
    )
    expected_ratios = [1, 2 / 2.000001, 2 / 2.000001, 6 / 5.000001, 1]
    assert [row.vibration_1h_vs_8h_ratio for row in rows] == pytest.approx(
        expected_ratios, rel=1e-12
    )


def test_constant_values_have_zero_stddev_after_spike(spark):
    constant_readings = [
        (day(0, hours=9, minutes=n // 3), 1.0, 41.61) for n in range(30)
    ]
    rows = collect_rolling_features(spark, [(day(0), 1.0, 1e150), *constant_readings])
    assert {row.stddev_cycle_time_8h for row in rows[2:]} == {0.0}


def test_future_events_do_not_leak_into_earlier_rows(spark):
    rng = random.Random(3)
    readings = [
        (day(n / 40), rng.uniform(1, 9), rng.uniform(30, 50)) for n in range(800)
    ]
    assert collect_rolling_features(spark, readings)[:500] == collect_rolling_features(
        spark, readings[:500]
    )


@pytest.mark.parametrize("lane_rows", [1_000_000, 60], ids=["one lane", "many lanes"])
@pytest.mark.parametrize("direction", [1, -1], ids=["back", "ahead"])
def test_aggregates_match_brute_force_window_scan(spark, lane_rows, direction):
    rng = random.Random(4)
    edge_case_values = [None, math.nan, math.inf, 7.0, 7.0, 1e9]
    rows = [
        (
            rng.choice(["hot"] * 8 + ["cold", None]),
            rng.randrange(-1500, 1500),
            rng.gauss(50, 5),
        )
        for _ in range(2000)
    ]
    rows += [
        (key, time, rng.choice(edge_case_values)) for key, time, _ in rows[:200]
    ] + [("hot", None, 1.0)]
    result = trailing_aggregates(
        create_small_df(spark, rows, "key STRING, time BIGINT, x DOUBLE"),
        keys=["key"],
        time="time",
        clock=direction * F.floor(F.col("time") / 2),
        grain=2,
        aggregates=AGGREGATES,
        at_instant=[F.count("*").alias("copies")],
        lane_rows=lane_rows,
    ).collect()

    rows = [row for row in rows if None not in row[:2]]
    assert sorted(row[:2] for row in result) == sorted({row[:2] for row in rows})
    assert sum(row.copies for row in result) == len(rows)
    for actual in result:
        lagged_values = [
            (direction * (actual.time // 2 - time // 2), x)
            for key, time, x in rows
            if key == actual.key
        ]
        in_window = [
            (lag, x) for lag, x in lagged_values if 1 <= lag <= 60 and x is not None
        ]
        short_window, medium_window, long_window = (
            [x for lag, x in in_window if lag <= span and math.isfinite(x)]
            for span in (20, 40, 60)
        )
        assert actual.n == sum(lag <= 20 for lag, _ in in_window)
        assert actual.top == max(short_window, default=None)
        assert actual.mean == (
            pytest.approx(statistics.fmean(long_window), rel=1e-12)
            if long_window
            else None
        )
        assert actual.spread == (
            pytest.approx(statistics.stdev(medium_window), rel=1e-10)
            if len(medium_window) > 1
            else None
        )


def test_span_must_be_multiple_of_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        trailing_aggregates(
            spark.range(1),
            keys=[],
            time="id",
            clock=F.col("id"),
            grain=7,
            aggregates=AGGREGATES,
        )


@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), st.integers(-5, 30), st.booleans()),
        min_size=1,
    ),
    st.integers(1, 9),
)
def test_merge_frames_is_independent_of_batch_boundaries(rows, batch_size):
    rows.sort()
    table = pa.table(
        [*map(list, zip(*rows)), [1.0] * len(rows)],
        names=["key", "_offset", "_wanted", "one"],
    )
    frame = WindowFrame(["one"], ["count"], span=5, merge=np.add, empty=0.0)
    merged_batches = merge_frames(
        table.to_batches(batch_size), ["key"], ["key"], [frame]
    )
    assert [
        count for batch in merged_batches for count in batch["count"].to_pylist()
    ] == [
        sum(
            other_key == key and 1 <= offset - other_offset <= 5
            for other_key, other_offset, _ in rows
        )
        for key, offset, is_output in rows
        if is_output
    ]
