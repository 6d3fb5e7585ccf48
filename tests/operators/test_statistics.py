import math
import random
import statistics
from unittest.mock import patch

import numpy as np
import pytest

from linegauge.operators import quantiles
from linegauge.operators.drift import ks_distances, total_variation_distances
from linegauge.operators.quantiles import lower_medians, sketched_medians
from linegauge.sources.small import create_small_df


@pytest.mark.parametrize(
    "limits", [{}, {"size": 64, "most_values": 10}], ids=["two scans", "narrowing"]
)
def test_lower_medians_are_exact(spark, limits):
    rng = random.Random(6)
    columns = {
        "spread": [rng.gauss(0, 1) for _ in range(4000)],
        "tied": [rng.choice([1.0, 2.0, 2.0, rng.random() * 4]) for _ in range(4000)],
        "two_halves": [1.0, 2.0] * 2000,
        "gappy": [
            rng.choice([None, math.nan, -math.inf, rng.random()]) for _ in range(4000)
        ],
        "pair": [4.0, 3.0] + [None] * 3998,
        "absent": [math.nan] * 4000,
    }
    df = create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{name} DOUBLE" for name in columns)
    )
    finite = {
        name: [x for x in values if x is not None and math.isfinite(x)]
        for name, values in columns.items()
    }
    expected = {
        name: statistics.median_low(values) if values else None
        for name, values in finite.items()
    }
    assert lower_medians(df, list(columns), **limits) == expected


def test_lower_medians_recover_when_bracket_excludes_median(spark):
    df = spark.range(101).selectExpr("double(id) AS x", "double(id) AS y")
    original_narrow = quantiles._narrow
    bad_brackets = [
        {"x": quantiles._MedianBracket(10, 20), "y": quantiles._MedianBracket(80, 80)}
    ]
    with patch.object(
        quantiles,
        "_narrow",
        lambda *args: bad_brackets.pop() if bad_brackets else original_narrow(*args),
    ):
        assert lower_medians(df, ["x", "y"]) == {"x": 50, "y": 50}


def test_sketched_medians_handle_large_and_empty_inputs(spark):
    df = spark.range(0, 2_000_000, numPartitions=20).selectExpr("double(id) AS x")
    assert sketched_medians(df, ["x"]).first() == (
        "x",
        2_000_000,
        0,
        pytest.approx(1_000_000, abs=2_000),
    )
    assert sketched_medians(df.limit(0), ["x"]).collect() == [("x", 0, 0, None)]


def test_ks_distance_equals_max_ecdf_difference(spark):
    rng = np.random.default_rng(7)
    baseline = rng.normal(size=500).round(1)
    periods = {
        "same": baseline,
        "higher": rng.normal(0.5, size=80).round(1),
        "lower": rng.normal(-0.5, size=80),
        "apart": np.array([99.0]),
        "stuck": np.zeros(50),
    }
    rows = [
        ("a", name, x)
        for name, values in (periods | {None: baseline}).items()
        for x in values
    ]
    samples_df = create_small_df(
        spark,
        [*rows, ("no baseline", "same", 1.0)],
        "group STRING, period STRING, value DOUBLE",
    )
    distances = ks_distances(samples_df, ["group"], "period").collect()
    assert len(distances) == len(periods)
    for row in distances:
        values = periods[row.period]
        ecdf_diffs = [
            abs((values <= x).mean() - (baseline <= x).mean())
            for x in np.concatenate([values, baseline])
        ]
        assert row.ks_distance == pytest.approx(max(ecdf_diffs), abs=1e-12)
        assert (row.baseline_mean, row.period_mean) == pytest.approx(
            (baseline.mean(), values.mean())
        )


def test_total_variation_distance_includes_new_and_missing_categories(spark):
    rows = [("g", None, value) for value in "aabb"] + [
        ("g", "later", value) for value in "accc"
    ]
    samples_df = create_small_df(
        spark, rows, "group STRING, period STRING, value STRING"
    )
    assert total_variation_distances(samples_df, ["group"], "period").collect() == [
        ("g", "later", 4, 4, 0.75, "c")
    ]
