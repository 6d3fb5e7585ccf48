"""Evaluation metrics for logged scores, per model version and split, computed without sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linegauge.domain.feeds import LABEL
from linegauge.domain.periods import INITIAL_SPLIT_WINDOWS
from linegauge.domain.training_set import CLASS_NAMES
from linegauge.models.logistic import LogisticConfig
from linegauge.operators import curves, decisions
from linegauge.operators.skew import salted_join
from linegauge.sources.scratch import materialize
from linegauge.sources.small import collect_bounded, create_small_df
from linegauge.sources.tables import read_table

# A model underperforms at or below this validation AUC-PR, and is overfitted above this train-validation gap.
AUC_PR_FLOOR = 0.1
OVERFIT_GAP = 0.05
# AUC values are tied if they are equal after rounding to this many decimal places.
TIE_DECIMALS = 9

_GROUP_COLUMNS = ["model_version", "split"]


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, first: str = "train", last: str = "test"
) -> DataFrame:
    scored_df = read_table(spark, data_dir, "scored_units").withColumnsRenamed(
        {LABEL: "label", "prob_defective": "score"}
    )
    return INITIAL_SPLIT_WINDOWS.assign(
        scored_df.filter("label IN (0, 1)"), first, last
    )


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, first: str = "train", last: str = "test"
) -> DataFrame:
    """Read the rows with a valid label and probability in the splits from `first` through `last`."""
    return _read_labelled_predictions(spark, data_dir, first, last).filter(
        "score BETWEEN 0 AND 1"
    )


def _compute_logged_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts from the logged predictions, ignoring the probabilities."""
    return decisions.confusion_counts(
        _read_labelled_predictions(spark, data_dir).filter("prediction IN (0, 1)"),
        _GROUP_COLUMNS,
    )


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    auc_df = curves.exact_areas(_read_labelled_scores(spark, data_dir), _GROUP_COLUMNS)
    return auc_df.selectExpr(
        *_GROUP_COLUMNS,
        "positives AS defective_rows",
        "negatives AS sound_rows",
        "auc_roc",
    )


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve, the metric used for model selection."""
    auc_df = curves.exact_areas(_read_labelled_scores(spark, data_dir), _GROUP_COLUMNS)
    return auc_df.selectExpr(
        *_GROUP_COLUMNS,
        "positives + negatives AS row_count",
        "positives AS defective_rows",
        "auc_pr",
    )


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC-ROC and AUC-PR from about 1,000 score bins, using two scans and no row-level shuffle."""
    return curves.binned_areas(
        _read_labelled_scores(spark, data_dir), _GROUP_COLUMNS
    ).selectExpr(
        *_GROUP_COLUMNS,
        "positives + negatives AS row_count",
        "positives AS defective_rows",
        "auc_roc AS approx_auc_roc",
        "auc_pr AS approx_auc_pr",
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score."""
    return curves.pr_points(
        curves.score_steps(_read_labelled_scores(spark, data_dir), _GROUP_COLUMNS),
        _GROUP_COLUMNS,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false and true positive rates at every distinct score."""
    return curves.roc_points(
        curves.score_steps(_read_labelled_scores(spark, data_dir), _GROUP_COLUMNS),
        _GROUP_COLUMNS,
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed defect rate in ten equal-width bins."""
    return curves.calibration_bins(
        _read_labelled_scores(spark, data_dir), _GROUP_COLUMNS
    ).withColumnRenamed("positive_rate", "defect_rate")


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for the logged predictions."""
    metrics_df = decisions.with_weighted_metrics(
        _compute_logged_confusion_counts(spark, data_dir)
    )
    return metrics_df.select(
        *_GROUP_COLUMNS, "row_count", "accuracy", "precision", "recall", "f1"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of labels against logged predictions, with counts and row percentages."""
    return decisions.build_confusion_matrix(
        _compute_logged_confusion_counts(spark, data_dir), _GROUP_COLUMNS
    ).withColumnRenamed("label", LABEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with macro and weighted averages."""
    return decisions.build_classification_report(
        _compute_logged_confusion_counts(spark, data_dir), _GROUP_COLUMNS, CLASS_NAMES
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for the defective class at 99 thresholds."""
    return decisions.sweep_thresholds(
        _read_labelled_scores(spark, data_dir), _GROUP_COLUMNS
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the highest F1 for the defective class."""
    return decisions.select_best_thresholds(
        threshold_sweep(spark, data_dir), _GROUP_COLUMNS
    )


def tuned_threshold_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version on the test split, using the threshold tuned on its validation split."""
    group_columns = ["model_version"]
    sweep_df = decisions.sweep_thresholds(
        _read_labelled_scores(spark, data_dir, "validation", "validation"),
        group_columns,
    )
    best_thresholds_df = decisions.select_best_thresholds(sweep_df, group_columns)
    threshold_lookup_df = create_small_df(
        spark,
        collect_bounded(best_thresholds_df, "model versions"),
        best_thresholds_df.schema,
    )
    predictions_df = (
        _read_labelled_scores(spark, data_dir, "test")
        .join(F.broadcast(threshold_lookup_df), group_columns, "left")
        .withColumn(
            "threshold", F.coalesce("best_threshold", F.lit(LogisticConfig().threshold))
        )
        .withColumn("prediction", F.expr("int(score > threshold)"))
    )
    counts_df = decisions.confusion_counts(
        predictions_df, [*group_columns, "threshold"]
    ).drop("unlabelled")
    return decisions.with_positive_class_metrics(counts_df)


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overfitting per model version as training minus validation AUC, for both PR and ROC."""
    auc_df = curves.exact_areas(
        _read_labelled_scores(spark, data_dir, last="validation"), _GROUP_COLUMNS
    )
    agg_exprs = []
    for metric in ("auc_pr", "auc_roc"):
        train_auc, val_auc = (
            f"max(if(split = '{split}', {metric}, NULL))"
            for split in ("train", "validation")
        )
        agg_exprs += [
            f"{train_auc} AS train_{metric}",
            f"{val_auc} AS val_{metric}",
            f"{train_auc} - {val_auc} AS gap_{metric}",
        ]
    return auc_df.groupBy("model_version").agg(*map(F.expr, agg_exprs))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank registered model versions by validation AUC-PR, flagging underperforming and overfitted ones."""
    versions_df = read_table(spark, data_dir, "model_versions").join(
        generalization_gap(spark, data_dir), "model_version"
    )
    # There is only one row per registered version at this point, so a single window partition is enough.
    rank_window = Window.orderBy(
        F.round("val_auc_pr", TIE_DECIMALS).desc(), "registered_at", "model_version"
    )
    return versions_df.filter("val_auc_pr IS NOT NULL").select(
        "model_version",
        F.row_number().over(rank_window).cast("long").alias("place"),
        "reg_param",
        "elastic_net_param",
        "val_auc_pr",
        "gap_auc_pr",
        F.expr(f"val_auc_pr > {AUC_PR_FLOOR} AS above_floor"),
        F.expr(f"(gap_auc_pr > {OVERFIT_GAP}) IS TRUE AS overfitted"),
    )


def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay champion/challenger promotion over all scored versions, using the test units common to all of them."""
    scores_df = _read_labelled_scores(spark, data_dir, "test").select(
        "model_version", "unit_id", "label", "score"
    )
    versions_df = read_table(spark, data_dir, "model_versions")
    scored_versions_df = versions_df.join(
        scores_df.select("model_version").distinct(), "model_version", "left_semi"
    )
    candidate_versions = [
        row.model_version
        for row in collect_bounded(scored_versions_df, "model versions")
    ]
    is_candidate = F.col("model_version").isin(candidate_versions)

    scores_df = scores_df.filter(is_candidate)
    version_counts_df = (
        scores_df.select("unit_id", "model_version")
        .distinct()
        .groupBy("unit_id")
        .count()
    )
    partially_scored_df = version_counts_df.filter(
        F.col("count") < len(candidate_versions)
    )
    common_scores_df = materialize(
        salted_join(scores_df, partially_scored_df, "unit_id", "left_anti").drop(
            "unit_id"
        ),
        "shared-units",
    )
    auc_df = versions_df.filter(is_candidate).join(
        curves.exact_areas(common_scores_df, ["model_version"]), "model_version", "left"
    )

    # The champion is the best preceding version, unless the first has a null AUC-PR and so is never replaced.
    registration_window = Window.orderBy("registered_at", "model_version")
    preceding_window = registration_window.rowsBetween(Window.unboundedPreceding, -1)
    rounded_auc = F.round("auc_pr", TIE_DECIMALS)
    round_number = F.row_number().over(registration_window)
    beats_champion = F.first("auc_pr").over(registration_window).isNotNull() & (
        rounded_auc > F.max(rounded_auc).over(preceding_window)
    )
    champion = F.last(
        F.when(F.col("promoted"), F.struct("model_version", "auc_pr")), ignorenulls=True
    ).over(preceding_window)
    return auc_df.withColumn(
        "promoted", (round_number == 1) | F.coalesce(beats_champion, F.lit(False))
    ).select(
        round_number.cast("long").alias("round_no"),
        F.col("model_version").alias("challenger_version"),
        champion["model_version"].alias("champion_version"),
        F.col("auc_pr").alias("challenger_auc_pr"),
        champion["auc_pr"].alias("champion_auc_pr"),
        "promoted",
    )
