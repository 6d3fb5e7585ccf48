"""Events (inspections joined to their lab labels) and the model spine derived from them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linegauge.domain.feeds import INSPECTION_FEED, LABEL, LABEL_FEED
from linegauge.functions.times import truncate_to_millis
from linegauge.operators.interval_join import left_interval_join

# Maximum time between an inspection and a matching label.
MAX_LABEL_DELAY = timedelta(days=35)

EVENT_SCHEMA = StructType(
    [
        *INSPECTION_FEED.typed_schema,
        LABEL_FEED.typed_schema[LABEL],
        LABEL_FEED.typed_schema["label_available_date"],
    ]
)

# Keys, label, and the attributes available at inspection time.
SPINE_COLUMNS = (
    "unit_id",
    "machine_id",
    "timestamp",
    LABEL,
    "label_available_date",
    "line_id",
    "shift",
    "material_batch_id",
    "operator_experience_yrs",
    "temperature_celsius",
    "pressure_bar",
    "vibration_mm_s",
    "voltage_v",
    "current_ma",
    "humidity_pct",
    "particle_count_m3",
    "solder_thickness_um",
    "alignment_error_um",
    "optical_density",
    "cycle_time_s",
    "tool_wear_pct",
    "time_since_maintenance_h",
    "production_speed_pct",
    "spc_xbar",
    "spc_range",
    "cumulative_defect_rate_shift",
)
SPINE_SCHEMA = StructType([EVENT_SCHEMA[name] for name in SPINE_COLUMNS])


def join_labels(
    inspections: DataFrame, labels: DataFrame, max_delay: timedelta = MAX_LABEL_DELAY
) -> DataFrame:
    """Left join clean inspections to their unit's labels within `max_delay`: one row per match, or one unlabelled."""
    return left_interval_join(
        inspections,
        labels.select(LABEL_FEED.record_schema.names),
        key="unit_id",
        event_time=INSPECTION_FEED.event_time,
        follower_time=LABEL_FEED.event_time,
        within=max_delay,
    )


def build_spine(events: DataFrame) -> DataFrame:
    """Build one spine row per batch or streaming event, truncating the label timestamp to milliseconds."""
    return events.select(*SPINE_COLUMNS).withColumn(
        "label_available_date", truncate_to_millis("label_available_date")
    )


def labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.filter(f"{LABEL} IS NOT NULL")
