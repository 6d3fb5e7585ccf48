"""Rolling machine features over the 1, 8 and 24 hours preceding each inspection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from linegauge.functions.numbers import safe_divide
from linegauge.functions.times import to_millis
from linegauge.operators.rolling import (
    Count,
    StdDev,
    Maximum,
    Mean,
    aggregates_by_age,
    trailing_aggregates,
)
from linegauge.operators.skew import salted_join

HOUR_MS = to_millis(timedelta(hours=1))
LOOKBACK = timedelta(hours=24)

FEATURE_KEY = ("machine_id", "timestamp")
TRAILING_FEATURES = (
    Count("count_units_1h", "unit_id", HOUR_MS),
    Mean("avg_vibration_1h", "vibration_mm_s", HOUR_MS),
    Maximum("max_tool_wear_1h", "tool_wear_pct", HOUR_MS),
    Count("count_units_8h", "unit_id", 8 * HOUR_MS),
    Mean("avg_vibration_8h", "vibration_mm_s", 8 * HOUR_MS),
    Maximum("max_vibration_8h", "vibration_mm_s", 8 * HOUR_MS),
    Mean("avg_temperature_8h", "temperature_celsius", 8 * HOUR_MS),
    StdDev("stddev_cycle_time_8h", "cycle_time_s", 8 * HOUR_MS),
    Count("count_units_24h", "unit_id", 24 * HOUR_MS),
    Mean("avg_vibration_24h", "vibration_mm_s", 24 * HOUR_MS),
)
VIBRATION_RATIO = "vibration_1h_vs_8h_ratio"
RATIO_EPSILON = 1e-6

FEATURES = (*(feature.name for feature in TRAILING_FEATURES), VIBRATION_RATIO)
COUNT_FEATURES = tuple(
    feature.name for feature in TRAILING_FEATURES if isinstance(feature, Count)
)
# Floating-point features, whose least significant digits depend on summation order.
FLOAT_FEATURES = tuple(name for name in FEATURES if name not in COUNT_FEATURES)
FEATURE_INPUTS = (
    *FEATURE_KEY,
    *dict.fromkeys(feature.column for feature in TRAILING_FEATURES),
)
FEATURE_SCHEMA = StructType(
    [StructField("machine_id", StringType()), StructField("timestamp", TimestampType())]
    + [
        StructField(name, LongType() if name in COUNT_FEATURES else DoubleType())
        for name in FEATURES
    ]
)


def compute_rolling_features(
    events: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Compute one feature row per machine and distinct event time.

    Each window frame ends one millisecond before its event, so no unit contributes to its own features.
    `census` is passed through to `trailing_aggregates`.
    """
    aggregated = trailing_aggregates(
        events,
        keys=["machine_id"],
        time="timestamp",
        clock=F.unix_millis("timestamp"),
        grain=to_millis(timedelta(seconds=1)),
        aggregates=TRAILING_FEATURES,
        census=census,
    )
    return _with_vibration_ratio(aggregated)


def compute_latest_features(events: DataFrame) -> DataFrame:
    """Compute each machine's latest `compute_rolling_features` row with a single conditional aggregation."""
    latest_timestamps = events.groupBy("machine_id").agg(
        F.max("timestamp").alias("_newest")
    )
    aggregated = aggregates_by_age(
        salted_join(events, latest_timestamps, "machine_id"),
        by=["machine_id", "_newest"],
        age=F.unix_millis("_newest") - F.unix_millis("timestamp"),
        aggregates=TRAILING_FEATURES,
    )
    return _with_vibration_ratio(aggregated.withColumnRenamed("_newest", "timestamp"))


def _with_vibration_ratio(df: DataFrame) -> DataFrame:
    """Add the 1h to 8h mean vibration ratio. Above 1 means rising vibration; it is 1 if there are no recent units."""
    ratio = safe_divide(
        "avg_vibration_1h", F.col("avg_vibration_8h") + RATIO_EPSILON, 1.0
    )
    return df.withColumn(VIBRATION_RATIO, ratio)
