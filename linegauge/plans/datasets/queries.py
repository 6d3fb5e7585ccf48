"""Training set validation, splitting and versioning."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain.events import labelled
from linegauge.domain.features import (
    COUNT_FEATURES,
    FEATURE_INPUTS,
    FEATURE_KEY,
    compute_rolling_features,
)
from linegauge.domain.feeds import LABEL
from linegauge.domain.history import History
from linegauge.domain.periods import (
    PREVIOUS_REFRESH_DATES,
    INITIAL_SPLIT_WINDOWS,
    LAST_REFRESH_DATE,
)
from linegauge.domain.training_set import (
    ROW_KEYS,
    get_feature_columns,
    join_features_as_of,
)
from linegauge.models.preparation import ClassCounts, class_weight
from linegauge.operators.splits import SPLITS, TRAINING_MODES, UNUSED, SplitWindows
from linegauge.session import run_concurrently
from linegauge.sources.scratch import materialize, new_scratch_path
from linegauge.sources.small import create_small_df
from linegauge.sources.tables import read_history
from linegauge.sources.versioned import VersionedTable


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows from raw inspections to the training set, and check that the feature join preserves the count."""
    history = read_history(spark, data_dir)
    spine_df = materialize(history.events.select(*FEATURE_INPUTS, LABEL), "spine")
    non_null_feature = COUNT_FEATURES[0]
    features_df = materialize(
        compute_rolling_features(spine_df).select(*FEATURE_KEY, non_null_feature),
        "feature-keys",
    )
    count_dfs = [
        history.inspections.selectExpr("count(*) AS raw_rows"),
        history.clean_inspections.selectExpr("count(*) AS clean_rows"),
        spine_df.selectExpr("count(*) AS spine_rows"),
        features_df.selectExpr("count(*) AS feature_rows"),
        join_features_as_of(
            spine_df.select(*FEATURE_KEY, LABEL), features_df
        ).selectExpr(
            "count(*) AS joined_rows",
            f"count_if({non_null_feature} IS NULL) AS rows_without_features",
            f"count({LABEL}) AS labelled_rows",
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    totals_df = combined_df.selectExpr(
        *(f"max({name}) AS {name}" for name in combined_df.columns)
    )
    return totals_df.withColumn("counts_match", F.expr("joined_rows = spine_rows"))


def _select_labelled_keys(history: History) -> DataFrame:
    return labelled(history.events).select(*ROW_KEYS, LABEL)


def _get_latest_date(df: DataFrame) -> date | None:
    return df.agg(F.to_date(F.max("timestamp"))).first()[0]


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row to a split, both by whole days and with the `stop_at_midnight` cutoff."""
    labelled_df = materialize(
        _select_labelled_keys(read_history(spark, data_dir)), "labelled"
    )
    windows = replace(INITIAL_SPLIT_WINDOWS, test_end=_get_latest_date(labelled_df))
    midnight_split = windows.split_name(stop_at_midnight=True)
    return labelled_df.withColumns(
        {"split": windows.split_name(), "midnight_split": midnight_split}
    )


def _summarise_subsets(
    df: DataFrame, subset_column: str, subsets: dict[str, Column]
) -> DataFrame:
    """Return one summary row per subset, including empty ones, in a single scan. Subsets may overlap."""
    summary_structs = [
        F.struct(
            F.lit(subset).alias(subset_column),
            F.count_if(condition).alias("row_count"),
            F.count_if(condition & F.expr(f"{LABEL} = 1")).alias("defective_rows"),
            F.min(F.when(condition, F.col("timestamp"))).alias("first_time"),
            F.max(F.when(condition, F.col("timestamp"))).alias("last_time"),
        )
        for subset, condition in subsets.items()
    ]
    return df.agg(F.array(*summary_structs).alias("figures")).select(
        F.inline("figures")
    )


def data_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and date ranges of the labelled rows, per split and overall."""
    labelled_df = _select_labelled_keys(read_history(spark, data_dir)).withColumn(
        "assigned", INITIAL_SPLIT_WINDOWS.split_name()
    )
    subsets = {split: F.col("assigned") == split for split in (UNUSED, *SPLITS)} | {
        "all": F.lit(True)
    }
    return _summarise_subsets(labelled_df, "split", subsets).selectExpr(
        "split",
        "row_count",
        "defective_rows",
        "date(first_time) AS first_date",
        "date(last_time) AS last_date",
    )


def training_mode_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts, class weights and the latest inspection time for each training mode."""
    subsets = {mode: INITIAL_SPLIT_WINDOWS.in_mode(mode) for mode in TRAINING_MODES}
    total_count = F.col("row_count")
    defective_count = F.col("defective_rows")
    return _summarise_subsets(
        _select_labelled_keys(read_history(spark, data_dir)), "training_mode", subsets
    ).select(
        "training_mode",
        total_count,
        defective_count,
        (total_count - defective_count).alias("sound_rows"),
        class_weight(total_count, defective_count).alias("defective_weight"),
        class_weight(total_count, total_count - defective_count).alias("sound_weight"),
        "last_time",
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with class weights that balance rare defects against non-defective units."""
    train_df = materialize(
        _select_labelled_keys(read_history(spark, data_dir)).filter(
            INITIAL_SPLIT_WINDOWS.covers("train")
        ),
        "labelled",
    )
    return train_df.withColumn(
        "class_weight", ClassCounts.of(train_df, LABEL).weight(LABEL)
    )


def _count_rows_per_split(
    daily_counts_df: DataFrame, version: int, windows: SplitWindows
) -> DataFrame:
    summary_structs = []
    for split in SPLITS:
        start, end = windows.bounds(split)
        summary = F.struct(
            F.lit(version).cast("long").alias("dataset_version"),
            F.lit(split).alias("split"),
            F.lit(start).cast("date").alias("start_date"),
            F.lit(end).cast("date").alias("end_date"),
            F.zeroifnull(F.sum(F.when(windows.covers(split), F.col("count")))).alias(
                "row_count"
            ),
        )
        summary_structs.append(summary)
    return daily_counts_df.agg(F.array(*summary_structs).alias("sizes")).select(
        F.inline("sizes")
    )
