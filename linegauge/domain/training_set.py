"""Training and scoring datasets: spine rows joined to point-in-time machine features."""

from pyspark.sql import DataFrame

from linegauge.domain.events import SPINE_COLUMNS
from linegauge.domain.features import FEATURE_KEY, FEATURES
from linegauge.domain.feeds import LABEL
from linegauge.functions.sql_text import quoted
from linegauge.operators.asof_join import FeatureLookup, with_features

ROW_KEYS = ("unit_id", "machine_id", "timestamp")
CLASS_NAMES = ("sound", "defective")

# Exclude the label timestamp to prevent leakage: it is not known at inspection time.
TRAINING_COLUMNS = (
    *(name for name in SPINE_COLUMNS if name != "label_available_date"),
    *FEATURES,
)

# Retained for traceability, but never used as model inputs.
NON_INPUT_COLUMNS = (*ROW_KEYS, LABEL, "material_batch_id")


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the columns of a training set, excluding its keys and label."""
    return [name for name in df.columns if name not in (*ROW_KEYS, LABEL)]


def join_features_at_event_time(df: DataFrame, features: DataFrame) -> DataFrame:
    """Join inspections to the features computed from those same inspections.

    Each has a feature row at its exact timestamp, so the point-in-time lookup is an equi-join. Use
    `join_features_as_of` for rows from any other source.
    """
    # Put timestamp before machine_id in the join keys: sorting is faster with a high-cardinality leading key.
    joined = df.join(features, list(reversed(FEATURE_KEY)), "left")
    return joined.select(
        *FEATURE_KEY,
        *(quoted(name) for name in joined.columns if name not in FEATURE_KEY)
    )


def join_features_as_of(spine: DataFrame, features: DataFrame) -> DataFrame:
    """Join each spine row to its machine's latest features as of the row's timestamp."""
    feature_columns = [name for name in features.columns if name not in FEATURE_KEY]
    lookup = FeatureLookup(
        features, feature_columns, keys=["machine_id"], time="timestamp"
    )
    return with_features(spine.drop("label_available_date"), [lookup])
