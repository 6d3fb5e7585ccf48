"""Evaluate a model on every split, without sampling."""

from functools import partial

from pyspark.sql import DataFrame

from linegauge.domain.feeds import LABEL
from linegauge.domain.training_set import CLASS_NAMES
from linegauge.models.logistic import LogisticModel
from linegauge.models.metrics import METRICS, score_with_each
from linegauge.operators import curves, decisions
from linegauge.operators.splits import SplitWindows
from linegauge.session import run_concurrently
from linegauge.sources.scratch import materialize


def evaluate(
    model: LogisticModel, dataset: DataFrame, windows: SplitWindows, output_dir: str
) -> DataFrame:
    """Write a model's per-split curves and reports to a new directory, and return its per-split metrics."""
    spark = dataset.sparkSession
    group_keys = ["split"]
    scored = score_with_each({0: model}, windows.assign(dataset), LABEL, group_keys)
    score_steps, confusion_counts, threshold_sweep = run_concurrently(
        spark,
        lambda: materialize(curves.score_steps(scored, group_keys), "score-steps"),
        lambda: materialize(
            decisions.confusion_counts(scored, group_keys), "confusion-counts"
        ),
        lambda: materialize(
            decisions.sweep_thresholds(scored, group_keys), "threshold-sweep"
        ),
    )
    reports = {
        "pr_curve": curves.pr_points(score_steps, group_keys),
        "roc_curve": curves.roc_points(score_steps, group_keys),
        "calibration": curves.calibration_bins(scored, group_keys),
        "confusion_matrix": decisions.build_confusion_matrix(
            confusion_counts, group_keys
        ),
        "classification_report": decisions.build_classification_report(
            confusion_counts, group_keys, CLASS_NAMES
        ),
        "threshold_sweep": threshold_sweep,
    }
    run_concurrently(
        spark,
        *(
            partial(report.write.parquet, f"{output_dir}/{name}")
            for name, report in reports.items()
        ),
    )
    return (
        curves.compute_auc(score_steps, group_keys)
        .join(decisions.with_weighted_metrics(confusion_counts), group_keys)
        .join(decisions.select_best_thresholds(threshold_sweep, group_keys), group_keys)
        .selectExpr(
            *group_keys,
            "row_count",
            "positives AS defective_rows",
            *METRICS,
            "best_threshold",
            "best_f1",
        )
    )
