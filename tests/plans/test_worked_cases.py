"""Test catalog queries on one day of synthetic plant data against manually computed results."""

import math
from datetime import date, datetime

import pytest

from linegauge.plans.catalog import discover_queries
from linegauge.sources.small import create_small_df
from linegauge.sources.tables import SCHEMAS
from tests.support.records import inspection, verdict

JUNE = date(2022, 6, 1)
EIGHT = datetime(2022, 6, 1, 8)
HALF_PAST = datetime(2022, 6, 1, 8, 30)
TEN = datetime(2022, 6, 1, 10)
JUDGED = datetime(2022, 6, 5)
LATER = datetime(2025, 2, 1)


def score(version: int, year: int, label: int, probability: float) -> tuple:
    return (
        f"u{probability}",
        "MCH_1",
        datetime(year, 6, 1),
        label,
        0,
        probability,
        version,
        LATER,
    )


TABLES = {
    "inspections": [
        inspection("a", EIGHT, vibration_mm_s=2.0, tool_wear_pct=10.0),
        inspection("b", HALF_PAST, vibration_mm_s=8.0, shift="morning"),
        inspection("c", TEN),
        inspection(
            "bad", TEN, shift="Night", supplier_id=None, source_file="other.json"
        ),
        inspection("new", LATER),
        inspection("new machine", LATER, machine_id="MCH_2"),
    ],
    "lab_verdicts": [
        verdict(unit_id, JUDGED, label)
        for unit_id, label in [("a", 1), ("a", 0), ("b", 1), ("c", 2)]
    ],
    "quality_rules": [
        ("valid_shift", "shift IN ('morning', 'afternoon', 'night')", "inspections"),
        ("calm", "vibration_mm_s < 1", "trial"),
    ],
    "model_versions": [
        (1, "champion", 0.1, 0.0, 100, 0.5, -2.0, datetime(2024, 1, 2)),
        (2, "candidate", 0.01, 0.5, 100, 0.5, 0.0, datetime(2024, 1, 1)),
    ],
    "model_terms": [(1, "count_units_8h", 0.0, 2.0, 2.0)],
    "scored_units": [
        *(score(1, 2022, *row) for row in [(1, 0.9), (0, 0.1)]),
        *(
            score(version, 2023, *row)
            for version in (1, 2)
            for row in [(1, 0.1), (0, 0.9)]
        ),
    ],
}


@pytest.fixture(scope="module")
def plant(spark, tmp_path_factory) -> str:
    plant_dir = tmp_path_factory.mktemp("plant")
    for name, rows in TABLES.items():
        create_small_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{plant_dir}/{name}.parquet"
        )
    return str(plant_dir)


def approx_if_float(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


def test_variance_filter_reports_feature_names_and_variances(spark, plant):
    rows = sorted(discover_queries()["variance_filter"](spark, plant).collect())
    one_hot_features = [
        "line_id=LINE_A",
        "line_id=__unknown",
        "shift=night",
        "shift=morning",
        "shift=__unknown",
    ]
    count_features = ["count_units_1h", "count_units_8h", "count_units_24h"]
    assert [row.feature for row in rows[26:]] == count_features + one_hot_features
    # The sample variance of two equal values and a third that differs by d is d * d / 3.
    deltas = {
        "vibration_mm_s": 6,
        "tool_wear_pct": 40,
        **dict.fromkeys(count_features, 2),
        "shift=night": 1,
        "shift=morning": 1,
    }
    expected_variances = {name: delta * delta / 3 for name, delta in deltas.items()}
    assert {
        row.feature: row.sample_variance for row in rows if row.kept
    } == pytest.approx(expected_variances)
