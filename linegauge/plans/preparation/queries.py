"""Feature preprocessing steps. Each step is fitted on the training period only."""

import math

from pyspark.sql import DataFrame, SparkSession

from linegauge.domain.feeds import LABEL, SENSOR_COLUMNS
from linegauge.domain.periods import INITIAL_SPLIT_WINDOWS
from linegauge.domain.training_set import NON_INPUT_COLUMNS, ROW_KEYS
from linegauge.functions.sql_text import double_literal, fill_non_finite, finite_or_null
from linegauge.models import preparation
from linegauge.models.preparation import Encoding, InputRoles, Recipe
from linegauge.operators.quantiles import lower_medians, sketched_medians
from linegauge.sources.scratch import materialize
from linegauge.sources.small import create_small_df
from linegauge.sources.tables import read_history

_VECTOR_NAMES = {"line_id": "line_vector", "shift": "shift_vector"}


def _training(df: DataFrame) -> DataFrame:
    return df.filter(INITIAL_SPLIT_WINDOWS.covers("train"))


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings in clean inspections with their exact training medians."""
    inspections = read_history(spark, data_dir).clean_inspections
    medians = lower_medians(_training(inspections), SENSOR_COLUMNS)
    imputed_exprs = [
        f"{fill_non_finite(name, medians[name])} AS {name}" for name in SENSOR_COLUMNS
    ]
    missing_count_expr = " + ".join(
        f"bigint({finite_or_null(name)} IS NULL)" for name in SENSOR_COLUMNS
    )
    return inspections.selectExpr(
        *ROW_KEYS, *imputed_exprs, f"{missing_count_expr} AS missing_count"
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the readings in clean inspections and divide them by their training standard deviations.

    A reading with zero training variance is uninformative and is set to 0.
    """
    inspections = read_history(spark, data_dir).clean_inspections
    medians = lower_medians(_training(inspections), SENSOR_COLUMNS)
    imputed_exprs = {
        name: fill_non_finite(name, medians[name] or 0.0) for name in SENSOR_COLUMNS
    }
    scaled_exprs = [
        (
            f"{imputed_exprs[name]} / {double_literal(math.sqrt(variance))} AS {name}"
            if variance
            else f"0D AS {name}"
        )
        for name, (_, variance) in preparation.compute_slot_moments(
            _training(inspections), imputed_exprs
        ).items()
    ]
    return inspections.selectExpr(*ROW_KEYS, *scaled_exprs)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index lines and shifts by training frequency. Values unseen in training share the last index."""
    inspections = read_history(spark, data_dir).clean_inspections
    return preparation.category_index(
        inspections, list(_VECTOR_NAMES), INITIAL_SPLIT_WINDOWS.covers("train")
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the line and shift of each clean inspection. The last slot represents unseen values."""
    inspections = read_history(spark, data_dir).clean_inspections
    vectors = [
        preparation.assemble_feature_array(
            preparation.one_hot_slots(column, values)
        ).alias(_VECTOR_NAMES[column])
        for column, values in preparation.fit_categories(
            _training(inspections), list(_VECTOR_NAMES)
        ).items()
    ]
    return inspections.select(*ROW_KEYS, *_VECTOR_NAMES, *vectors)


def _fit_feature_slots(dataset: DataFrame) -> dict[str, str]:
    return Encoding.learn(
        _training(dataset), InputRoles.from_schema(dataset.schema, NON_INPUT_COLUMNS)
    ).slots


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each training set row's unscaled feature vector from imputed measurements, counts and indicators."""
    dataset = materialize(read_history(spark, data_dir).training_set, "training-set")
    return dataset.select(
        *ROW_KEYS,
        LABEL,
        preparation.assemble_feature_array(_fit_feature_slots(dataset)).alias(
            "features"
        ),
    )


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's training variance and, if it exceeds the threshold, its index after selection."""
    training_df = materialize(
        read_history(spark, data_dir).training_rows(INITIAL_SPLIT_WINDOWS),
        "training-set",
    )
    moments = preparation.compute_slot_moments(
        training_df, _fit_feature_slots(training_df)
    )
    variances = {feature: variance for feature, (_, variance) in moments.items()}
    selected = [
        feature
        for feature, variance in variances.items()
        if variance > Recipe().min_variance
    ]
    report = [
        (
            index,
            feature,
            variance,
            feature in selected,
            selected.index(feature) if feature in selected else None,
        )
        for index, (feature, variance) in enumerate(variances.items())
    ]
    schema = "slot_index BIGINT, feature STRING, sample_variance DOUBLE, kept BOOLEAN, selected_index BIGINT"
    return create_small_df(spark, report, schema)


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate imputation medians for all measurement features in one scan of the training rows."""
    training_df = read_history(spark, data_dir).training_rows(INITIAL_SPLIT_WINDOWS)
    measurements = InputRoles.from_schema(
        training_df.schema, NON_INPUT_COLUMNS
    ).measurements
    return sketched_medians(training_df, measurements).withColumnRenamed(
        "column_name", "feature"
    )
