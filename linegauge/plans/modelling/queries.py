"""Model training, selection and promotion."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain.events import labelled
from linegauge.domain.feeds import LABEL, SENSOR_COLUMNS
from linegauge.domain.periods import INITIAL_SPLIT_WINDOWS, LAST_REFRESH_DATE
from linegauge.domain.training_set import ROW_KEYS
from linegauge.models.logistic import (
    INTERCEPT,
    TERM_SCHEMA,
    LogisticConfig,
    with_probabilities,
)
from linegauge.models.preparation import InputRoles, Recipe
from linegauge.session import run_concurrently
from linegauge.sources.scratch import materialize, new_scratch_path
from linegauge.sources.small import create_small_df
from linegauge.sources.tables import read_history
from linegauge.sources.versioned import VersionedTable

REGULARIZATION_PATH = tuple(
    LogisticConfig(strength, elastic_net_param=0.5) for strength in (0.001, 0.01, 0.1)
)
CENTRED_RECIPE = Recipe(
    fill="mean",
    min_variance=0.001,
    centre=True,
    category_order="descending_text",
    drop_last=True,
)


def _materialize_training_rows(
    spark: SparkSession, data_dir: str, mode: str
) -> DataFrame:
    """Materialize the training rows for `mode`, since fitting scans them many times."""
    return materialize(
        read_history(spark, data_dir).training_rows(INITIAL_SPLIT_WINDOWS, mode),
        "training-set",
    )
