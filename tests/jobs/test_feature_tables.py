import random
from datetime import date
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pytest
from linegauge.domain.training_set import TRAINING_COLUMNS
from linegauge.jobs.feature_merge import IncrementalFeatures
from linegauge.jobs.inference_log import InferenceLog
from linegauge.models.logistic import LogisticModel, LogisticConfig, Term
from linegauge.sources.upserted import UpsertedTable
from tests.support.compare import assert_same_rows
from tests.support.records import START, day, make_history, inspection, verdict


def test_incremental_merge_matches_full_rebuild_and_is_idempotent(spark, folder):
    rng = random.Random(9)
    times = [day(0, hours=rng.randrange(24 * 30)) for _ in range(300)]
    inspections = [
        inspection(
            f"u{n}",
            time,
            time if n % 50 else day(45),
            machine_id=f"MCH_{n % 3}",
            vibration_mm_s=1 + n / 50,
        )
        for n, time in enumerate(times)
    ]
    verdicts = [verdict(f"u{n}", day(31)) for n in range(300)]
    verdicts += [verdict(f"u{n}", day(32), arrived=day(70)) for n in (7, 8)]
    history = make_history(spark, inspections, verdicts)
    table = IncrementalFeatures(spark, folder)

    for run, (since, before) in enumerate(
        pairwise(day(n).date() for n in (0, 20, 60, 80, 90)), start=1
    ):
        if run == 2:
            with patch.object(
                UpsertedTable, "upsert", side_effect=OSError
            ), pytest.raises(OSError):
                table.merge(run, history.ingested(since, before))
            with pytest.raises(ValueError, match="run 2 must finish"):
                table.merge(3, history)
        table.merge(run, history.ingested(since, before))
        table.merge(run, history.ingested(since, before))
        assert_same_rows(
            table.read().drop("last_changed_run"),
            history.ingested(before=before).features,
        )

    rows_written = [table.features.layers.read(run).count() for run in (3, 4)]
    assert 0 < rows_written[0] < 20
    assert rows_written[1] == 0


def test_merging_late_row_reads_only_affected_partitions(spark, folder):
    days = [0, 1, 2, 3, 4, 100, 200, 399]
    inspections = [inspection(f"u{n}", day(n)) for n in days] + [
        inspection("late", day(1.5), arrived=day(401.5))
    ]
    history = make_history(
        spark, inspections, [verdict(f"u{n}", day(n + 1)) for n in days]
    )
    table = IncrementalFeatures(spark, folder, days_per_folder=1)
    table.merge(1, history.ingested(before=day(401).date()))

    # Deliberately corrupt partitions past the late row's affected range, so the merge fails if it reads them.
    start_period = (START.date() - date(1970, 1, 1)).days
    max_periods = {
        "inspections": start_period + 2,
        "features": start_period + 2,
        "verdicts": start_period + 2 + 35,
    }
    unaffected_files = {
        path: path.read_bytes()
        for table_name, max_period in max_periods.items()
        for path in Path(folder, table_name).rglob("*.parquet")
        if int(path.parent.name.removeprefix("period=")) > max_period
    }
    for path in unaffected_files:
        path.write_bytes(b"unreadable")
    table.merge(2, history.ingested(since=day(401).date()))
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert len(unaffected_files) == 13
    assert_same_rows(table.read().drop("last_changed_run"), history.features)


def test_inference_log_preserves_scores_and_joins_labels_in_any_arrival_order(
    spark, folder
):
    log = InferenceLog(spark, folder)
    model = LogisticModel(
        (Term("count_units_1h", 0.0, 1.0, 1.0),), 0.0, LogisticConfig(), 3
    )
    batch_1 = make_history(
        spark, [inspection("a", day(0, minutes=5))] * 2, [verdict("late", day(2), 1)]
    )
    batch_2 = make_history(
        spark,
        [inspection("late", day(0)), inspection("b", day(9))],
        [verdict("a", day(3))],
    )
    for run, batch in [(1, batch_1), (2, batch_2), (2, batch_2)]:
        log.record(run, batch, model)
    log_df = log.read().select(
        "unit_id", "prob_defective", "is_defective", "scored_run", "labelled_run"
    )
    assert sorted(log_df.collect()) == [
        *[("a", 0.5, 0, 1, 2)] * 2,
        ("b", 0.5, None, 2, None),
        ("late", 0.5, 1, 2, 2),
    ]
    assert {*TRAINING_COLUMNS, "inference_timestamp"} < set(log.read().columns)
