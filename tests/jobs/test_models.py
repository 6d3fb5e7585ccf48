import csv
import math
import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from linegauge.domain.periods import INITIAL_SPLIT_WINDOWS
from linegauge.jobs.evaluation import evaluate
from linegauge.models.logistic import LogisticModel, LogisticConfig, Term
from linegauge.models.preparation import compute_slot_moments, slot_sql
from linegauge.sources.scratch import materialize
from linegauge.sources.small import create_small_df

FAST_SETTINGS = LogisticConfig(reg_param=0.01, max_iter=15)


@pytest.fixture(scope="module")
def dataset(spark):
    """Build a dataset where `signal` predicts defects and the line `opened later` is unseen in training."""
    rng, rows = random.Random(10), []
    for i in range(900):
        year, signal = 2022 + i % 3, rng.gauss(0, 1)
        noise = rng.choice([None, math.inf, rng.gauss(5, 2), rng.gauss(5, 2)])
        line = rng.choice(
            ["old", "it's=odd"] if year == 2022 else ["old", "opened later"]
        )
        label = int(signal + rng.gauss(0, 0.5) > 1)
        rows.append(
            (
                f"u{i}",
                "m",
                datetime(year, 6, 1),
                label,
                signal,
                noise,
                3.3,
                i % 2 == 0,
                line,
            )
        )
    schema = """unit_id STRING, machine_id STRING, timestamp TIMESTAMP, is_defective BIGINT,
        signal DOUBLE, noise DOUBLE, stuck DOUBLE, reworked BOOLEAN, line STRING"""
    return materialize(create_small_df(spark, rows, schema).coalesce(1), "dataset")


def test_slot_expressions_are_projected_before_aggregation(dataset):
    slots = {name: slot_sql(name, 5.0) for name in ("noise", "line=old")}
    with patch.object(
        type(dataset), "first", autospec=True, side_effect=type(dataset).first
    ) as first_spy:
        moments = compute_slot_moments(dataset, slots)
    plan_node = first_spy.call_args.args[0]._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() != "Aggregate":
        plan_node = plan_node.child()
    assert not any(
        column in plan_node.references().toString() for column in ("noise", "line")
    )
    for name, sql in slots.items():
        assert moments[name] == pytest.approx(
            tuple(dataset.selectExpr(f"avg({sql})", f"var_samp({sql})").first())
        )


def test_probability_equal_to_threshold_predicts_negative(spark):
    model = LogisticModel(
        (Term("x", fill_value=2.0, scale=4.0, coefficient=2.0),),
        -1.0,
        LogisticConfig(threshold=0.5),
    )
    scored = model.score(
        create_small_df(spark, [[None], [2.1], [-1e308], [1e308]], "x DOUBLE")
    ).collect()
    assert [row.prob_defective for row in scored] == pytest.approx(
        [0.5, 1 / (1 + math.exp(-0.05)), 0, 1]
    )
    assert [row.prediction for row in scored] == [0, 1, 0, 1]


def test_evaluation_writes_every_report_for_every_split(spark, folder, dataset):
    model = LogisticModel((Term("signal", 0.0, 1.0, 3.0),), -3.0, FAST_SETTINGS)
    assert all(
        row.auc_roc > 0.9
        for row in evaluate(model, dataset, INITIAL_SPLIT_WINDOWS, folder).collect()
    )
    reports = [
        "pr_curve",
        "roc_curve",
        "calibration",
        "confusion_matrix",
        "classification_report",
        "threshold_sweep",
    ]
    for report in reports:
        assert (
            spark.read.parquet(f"{folder}/{report}").select("split").distinct().count()
            == 3
        )
