"""Test catalog queries on small synthetic tables with edge cases that the larger tables do not cover."""

import math
from datetime import date, datetime

import pytest

from linegauge.plans.catalog import discover_queries
from linegauge.sources.small import create_small_df
from linegauge.sources.tables import SCHEMAS
from tests.support.records import day, inspection, verdict


@pytest.fixture
def run(spark, folder):
    def run_query(query_name: str, **tables: list) -> list:
        for name, rows in tables.items():
            create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
                f"{folder}/{name}.parquet"
            )
        return sorted(discover_queries()[query_name](spark, folder).collect())

    return run_query


def score(
    version: int, unit_id: str, label: int | None, probability: float | None
) -> tuple:
    return unit_id, "MCH_1", day(0), label, 0, probability, version, day(1)


def versions(*version_numbers: int) -> list[tuple]:
    return [
        (version, "none", 0.1, 0.0, 100, 0.5, 0.0, datetime(2024, 1, version))
        for version in version_numbers
    ]


def test_threshold_defaults_to_one_half_without_validation_rows(run):
    scores = [
        score(1, "a", 1, 0.9),
        score(1, "b", 1, 0.5),
        score(1, "c", 0, math.nan),
        score(1, "d", None, 0.9),
    ]
    assert run("tuned_threshold_test", scored_units=scores) == [
        (1, 0.5, 1, 0, 1, 0, 1.0, 0.5, 2 / 3)
    ]


def test_promotion_replay_ignores_skipped_units_and_unknown_versions(run):
    poor_scores = [("a", 1, 0.1), ("b", 0, 0.9)]
    good_scores = [("a", 1, 0.9), ("b", 0, 0.1)]
    by_version = {
        1: poor_scores,
        2: [*good_scores, ("only here", 0, 1.0)],
        3: good_scores,
        4: poor_scores,
        99: good_scores[:1],
    }
    scores = [
        score(version, *row) for version, rows in by_version.items() for row in rows
    ]
    assert run(
        "promotion_replay", scored_units=scores, model_versions=versions(1, 2, 3, 4, 5)
    ) == [
        (1, 1, None, 0.25, None, True),
        (2, 2, 1, 1.0, 0.25, True),
        (3, 3, 2, 1.0, 1.0, False),
        (4, 4, 2, 0.25, 1.0, False),
    ]


def test_initial_champion_with_null_auc_is_never_replaced(run):
    scores = [score(1, "a", 0, 0.5), score(2, "a", 1, 0.5)]
    replay = run("promotion_replay", scored_units=scores, model_versions=versions(1, 2))
    assert replay == [(1, 1, None, None, None, True), (2, 2, 1, 1.0, None, False)]


def test_label_delays_count_duplicates_and_exclude_invalid_or_early_verdicts(run):
    inspections = [inspection("a", day(0))] * 2 + [
        inspection("a", day(0), shift=None),
        inspection(None, day(0)),
    ]
    verdicts = [verdict("a", day(n)) for n in (-1, 0, 0.5, 35, 400)] + [
        verdict("a", day(9), 2),
        verdict(None, day(9)),
    ]
    report = run(
        "label_delay_quantiles", inspections=inspections, lab_verdicts=verdicts
    )
    assert report == [(date(2024, 3, 1), 6, 2, 35.0, 400.0, 400.0, 400.0)]


def test_unmatched_verdicts_get_first_applicable_reason(run):
    inspections = [inspection("reworked", day(n)) for n in (0, 1, 2, 100)] + [
        inspection("bad", day(0), shift="")
    ]
    verdict_days = [
        ("reworked", -1),
        ("reworked", 0),
        ("reworked", 37),
        ("reworked", 38),
        ("bad", 1),
        ("Bad", 1),
        (None, 1),
    ]
    verdicts = [verdict(unit_id, day(n), arrived=day(0)) for unit_id, n in verdict_days]
    audit = run("verdict_match_audit", inspections=inspections, lab_verdicts=verdicts)
    single_row_outcomes = dict.fromkeys(
        ["matched", "too_late", "inspection_quarantined", "unknown_unit", "invalid"], 1
    )
    assert {row.outcome: row.verdict_rows for row in audit} == single_row_outcomes | {
        "too_early": 2
    }


def test_heavily_duplicated_inputs_are_joined_as_weighted_rows(spark, folder):
    feeds = {
        "inspections": [inspection("a", day(0))],
        "lab_verdicts": [verdict("a", day(n)) for n in (1, 1, 1, 40)],
    }
    for name, records in feeds.items():
        duplicated_df = create_small_df(spark, records, SCHEMAS[name]).selectExpr(
            "*", "explode(sequence(1, 100000))"
        )
        duplicated_df.drop("col").write.parquet(f"{folder}/{name}.parquet")
    report = discover_queries()["label_delay_quantiles"](spark, folder).collect()
    assert report == [(date(2024, 3, 1), 4 * 10**10, 10**10, 1.0, 40.0, 40.0, 40.0)]
