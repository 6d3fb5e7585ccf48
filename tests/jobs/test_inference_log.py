from collections import Counter

from linegauge.jobs.inference_log import InferenceLog
from linegauge.models.logistic import LogisticModel, LogisticConfig, Term
from tests.support.records import day, make_history, inspection, verdict


def test_features_are_stored_once_and_duplicate_join_keys_fan_out(spark, folder):
    inspections = [
        inspection(unit, day(0), vibration_mm_s=level)
        for unit, level in zip("aaab", (2.0, 2.0, 3.0, 4.0))
    ]
    verdicts = [verdict("a", day(1), defective) for defective in (0, 0, 1)]
    log = InferenceLog(spark, folder)
    model = LogisticModel(
        (Term("vibration_mm_s", 0.0, 1.0, 1.0),), 0.0, LogisticConfig()
    )
    log.record(1, make_history(spark, inspections, verdicts), model)

    label_columns = ["is_defective", "label_available_date", "labelled_run"]
    assert log.judged.read().columns == [
        "unit_id",
        "timestamp",
        "scored_run",
        *label_columns,
    ]
    assert log.read().columns == [*log.scores.read().columns, *label_columns]
    pair_counts = Counter(
        (row.vibration_mm_s, row.is_defective) for row in log.read().collect()
    )
    assert pair_counts == {
        (2.0, 0): 4,
        (2.0, 1): 2,
        (3.0, 0): 2,
        (3.0, 1): 1,
        (4.0, None): 1,
    }
