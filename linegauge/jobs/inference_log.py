"""Inference log of inspection scores, joined with lab labels as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain.events import join_labels, labelled
from linegauge.domain.history import History
from linegauge.domain.training_set import join_features_at_event_time
from linegauge.jobs.feature_merge import IncrementalFeatures
from linegauge.models.logistic import LogisticModel
from linegauge.sources.by_day import DayPartitionedTable, collect_epoch_days

_SCORE_KEY = ["unit_id", "timestamp", "scored_run"]


class InferenceLog:
    """Two append-only tables under `folder`: `scores` (scores and model inputs) and `judged` (their labels).

    Labels are stored with only the score key, so the model inputs are shuffled and written once.
    A run reads only the day partitions affected by its new rows and never modifies earlier runs' output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.features = IncrementalFeatures(spark, f"{folder}/state")
        self.scores = DayPartitionedTable(spark, f"{folder}/scores")
        self.judged = DayPartitionedTable(spark, f"{folder}/judged")

    def record(self, run_id: int, new_rows: History, model: LogisticModel) -> None:
        """Score a run's inspections and incrementally join scores to labels. Runs start at 1 and are idempotent."""
        if self.judged.has(run_id):
            return
        if run_id > 1 and not self.judged.has(run_id - 1):
            raise ValueError(f"run {run_id - 1} must finish before run {run_id}")
        self.features.merge(run_id, new_rows)
        run_id_col = F.lit(run_id).cast("long")

        days = collect_epoch_days(self.features.inspections.read(run_id), "timestamp")
        inputs = join_features_at_event_time(
            new_rows.clean_inspections,
            self.features.read(days).drop("last_changed_run"),
        )
        audit_columns = {
            "inference_timestamp": F.current_timestamp(),
            "scored_run": run_id_col,
        }
        self.scores.write(model.score(inputs).withColumns(audit_columns), run_id)

        previous_scores = (
            self.scores.on_days(self.features.judged_days(run_id))
            .read_appended()
            .filter(F.col("scored_run") < run_id)
        )
        joined = join_labels(
            _distinct_score_keys(self.scores.read(run_id)),
            self.features.verdicts_for(days),
        ).union(
            join_labels(
                _distinct_score_keys(previous_scores),
                self.features.verdicts.read(run_id),
            )
        )
        self.judged.write(
            labelled(joined).withColumn("labelled_run", run_id_col), run_id
        )

    def read(self) -> DataFrame:
        """Return one row per score and label, with the `labelled_run` that joined them.

        Unlabelled scores appear once, with null label columns.
        """
        scores = self.scores.read_appended()
        labels = self.judged.read_appended().hint("merge")
        unlabelled = scores.join(
            labels.select(_SCORE_KEY), _SCORE_KEY, "left_anti"
        ).select(scores.columns)
        return unlabelled.unionByName(
            scores.join(labels, _SCORE_KEY), allowMissingColumns=True
        )


def _distinct_score_keys(scores: DataFrame) -> DataFrame:
    return scores.select(_SCORE_KEY).distinct()
