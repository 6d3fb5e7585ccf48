import numpy as np
import pytest

from linegauge.operators import curves, decisions
from linegauge.operators.running_totals import add_running_totals
from linegauge.sources.small import create_small_df
from tests.support import by_hand

SCHEMA = "model STRING, label BIGINT, score DOUBLE"


@pytest.fixture
def six_units(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)]
    return create_small_df(spark, rows, "label BIGINT, score DOUBLE").selectExpr(
        "*", "int(score > 0.5) AS prediction"
    )


def test_metrics_match_worked_example(six_units):
    assert curves.exact_areas(six_units).first() == pytest.approx(
        (3, 3, 5 / 6, 61 / 72)
    )
    assert decisions.confusion_counts(six_units).first() == (2, 1, 1, 2, 0)
    assert decisions.select_best_thresholds(
        decisions.sweep_thresholds(six_units)
    ).first() == (0.31, 6 / 7)


def test_missing_class_returns_null_auc_and_zero_metrics(spark):
    scored_df = create_small_df(
        spark, [("sound", 0, 0.0), ("sound", 0, -0.0), ("defective", 1, 1.0)], SCHEMA
    )
    for auc_df in (
        curves.exact_areas(scored_df, ["model"]),
        curves.binned_areas(scored_df, ["model"]),
    ):
        assert sorted(auc_df.collect()) == [
            ("defective", 1, 0, None, 1.0),
            ("sound", 0, 2, None, None),
        ]

    negatives_df = scored_df.where("label = 0").selectExpr("*", "0 AS prediction")
    counts_df = decisions.confusion_counts(negatives_df)
    assert decisions.select_best_thresholds(
        decisions.sweep_thresholds(negatives_df)
    ).first() == (0.01, 0)
    assert [
        row.row_pct for row in decisions.build_confusion_matrix(counts_df).collect()
    ] == [100, 0, None, None]
    assert [
        row.f1 for row in decisions.build_classification_report(counts_df).collect()
    ] == [1, 0, 0.5, 1]
    assert curves.exact_areas(scored_df.limit(0), ["model"]).count() == 0


def test_calibration_bins_are_closed_on_the_right(spark):
    scored_df = create_small_df(
        spark,
        [("m", 0, score) for score in (0.0, 0.1, 0.3, 0.1 + 0.2, 0.7, 1.0)],
        SCHEMA,
    )
    bins_df = curves.calibration_bins(scored_df).select("bin_no", "row_count")
    assert dict(bins_df.collect()) == {1: 2, 3: 1, 4: 1, 7: 1, 10: 1}


@pytest.fixture(scope="module")
def awkward_scores() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(5)
    labels = (rng.random(6000) < 0.3).astype(int)
    imbalanced_labels = (rng.random(6000) < 0.003).astype(int)
    margins = rng.normal(size=6000)
    scores = 1 / (1 + np.exp(-margins - labels))
    return {
        "distinct": (labels, scores),
        "tied": (labels, scores.round(1)),
        "squeezed": (labels, 0.5 + scores * 1e-9),
        "one hot score": (labels, np.where(rng.random(6000) < 1 / 3, 0.25, scores)),
        "rare defects": (
            imbalanced_labels,
            1 / (1 + np.exp(-margins - 3 * imbalanced_labels)),
        ),
    }


def test_auc_matches_reference_across_score_distributions(spark, awkward_scores):
    rows = [
        (name, int(label), score)
        for name, labels_and_scores in awkward_scores.items()
        for label, score in zip(*labels_and_scores)
    ]
    scored_df = create_small_df(spark, rows, SCHEMA)
    exact, binned = (
        {row.model: row for row in compute_auc(scored_df, ["model"]).collect()}
        for compute_auc in (curves.exact_areas, curves.binned_areas)
    )
    for name, labels_and_scores in awkward_scores.items():
        assert exact[name].auc_roc == pytest.approx(
            by_hand.auc_roc(*labels_and_scores), abs=1e-12
        )
        assert exact[name].auc_pr == pytest.approx(
            by_hand.auc_pr(*labels_and_scores), abs=1e-12
        )
        assert binned[name].auc_roc == pytest.approx(exact[name].auc_roc, abs=0.001)
        assert binned[name].auc_pr == pytest.approx(exact[name].auc_pr, abs=0.005)


def test_binned_auc_handles_thousands_of_groups_without_exact_fallback(
    spark, monkeypatch
):
    df = spark.range(2100 * 12)
    scored_df = df.selectExpr(
        "id % 2100 AS model", "int(id % 11 < 3) AS label", "id % 97 / 97 AS score"
    )
    exact_pdf = (
        curves.exact_areas(scored_df, ["model"])
        .toPandas()
        .set_index("model")
        .sort_index()
    )
    monkeypatch.delattr(curves, "exact_areas")
    binned_pdf = (
        curves.binned_areas(scored_df, ["model"])
        .toPandas()
        .set_index("model")
        .sort_index()
    )
    assert len(binned_pdf) == 2100
    assert (binned_pdf - exact_pdf).abs().max().max() <= 0.002


@pytest.mark.parametrize("edges", [[0.0], [1.0, 2.5, 3.0, 99.0]])
def test_running_totals_are_independent_of_range_boundaries(spark, edges):
    rows = [(group, float(n % 6), n) for group in "ab" for n in range(20)]
    counts_df = create_small_df(spark, rows, "group STRING, x DOUBLE, n BIGINT")
    totals = add_running_totals(
        counts_df, by=["group"], order="x", amounts=["n"], edges=edges
    ).collect()
    assert len(totals) == len(rows)
    for row in totals:
        assert row.n_upto == sum(n for n in range(20) if n % 6 <= row.x)
        assert row.n_tied == sum(n for n in range(20) if n % 6 == row.x)
        assert row.n_total == sum(range(20))
