"""Schemas, data quality rules and allowed lateness for the inspection and label feeds."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from linegauge.functions.times import to_micros, with_parsed_timestamp
from linegauge.operators.rules import Rule, filter_invalid_rows, filter_valid_rows

LABEL = "is_defective"
INGESTION_TIMESTAMP = "ingestion_timestamp"

STRING_FIELDS = (
    "unit_id",
    "timestamp",
    "machine_id",
    "material_batch_id",
    "line_id",
    "shift",
    "supplier_id",
)
SENSOR_COLUMNS = (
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
    "tool_wear_pct",
    "production_speed_pct",
    "operator_experience_yrs",
    "cycle_time_s",
    "time_since_maintenance_h",
    "spc_xbar",
    "spc_range",
    "cumulative_defect_rate_shift",
)

# Plausible range of each sensor as (rule name, column, min, max). Bounds are inclusive.
SENSOR_RANGES = (
    ("valid_temperature", "temperature_celsius", 220, 310),
    ("valid_pressure", "pressure_bar", 2, 8),
    ("valid_vibration", "vibration_mm_s", 0.5, 15),
    ("valid_voltage", "voltage_v", 3, 3.6),
    ("valid_current", "current_ma", 60, 220),
    ("valid_humidity", "humidity_pct", 20, 80),
    ("valid_particle_count", "particle_count_m3", 100, 8000),
    ("valid_solder_thickness", "solder_thickness_um", 60, 220),
    ("valid_alignment_error", "alignment_error_um", 0.1, 50),
    ("valid_optical_density", "optical_density", 0, 1),
    ("valid_tool_wear", "tool_wear_pct", 0, 100),
    ("valid_production_speed", "production_speed_pct", 60, 130),
)

# Allowed values for each categorical column. In the machine LIKE pattern, `_` matches any single character.
INSPECTION_DOMAIN_RULES = {
    "shift": Rule.one_of("valid_shift", "shift", ("morning", "afternoon", "night")),
    "supplier_id": Rule.one_of(
        "valid_supplier_id",
        "supplier_id",
        ("SUP_ALPHA", "SUP_BETA", "SUP_GAMMA", "SUP_DELTA"),
    ),
    "line_id": Rule.one_of(
        "valid_line_id", "line_id", ("LINE_A", "LINE_B", "LINE_C", "LINE_D")
    ),
    "machine_id": Rule.like("valid_machine_format", "machine_id", "MCH_%"),
}
LABEL_DOMAIN_RULES = {LABEL: Rule.one_of("valid_defect_flag", LABEL, (0, 1))}

_AUDIT_FIELDS = [
    StructField(INGESTION_TIMESTAMP, TimestampType()),
    StructField("source_file", StringType()),
]


@dataclass(frozen=True, eq=False)
class Feed:
    """An append-only feed of records. Methods accept both batch and streaming DataFrames of raw rows.

    A raw row is a record with an unparsed event time, plus its ingestion timestamp and source file.
    """

    name: str
    record_schema: StructType
    event_time: str
    lateness: timedelta
    rules: tuple[Rule, ...]

    @property
    def raw_schema(self) -> StructType:
        return StructType(self.record_schema.fields + _AUDIT_FIELDS)

    @property
    def typed_schema(self) -> StructType:
        event_time_field = StructField(self.event_time, TimestampType())
        return StructType(
            [
                event_time_field if field.name == self.event_time else field
                for field in self.raw_schema
            ]
        )

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Return all rows with the event time parsed. Unparseable values become null."""
        return with_parsed_timestamp(raw_df, self.event_time)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the typed rows that pass every rule."""
        return filter_valid_rows(self.typed(raw_df), self.rules)

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the typed rows that fail validation and should be quarantined."""
        return filter_invalid_rows(self.typed(raw_df), self.rules)

    def is_late(self) -> Column:
        """Return a predicate for typed rows ingested more than `lateness` after their event time."""
        return F.unix_micros(INGESTION_TIMESTAMP) - F.unix_micros(
            self.event_time
        ) > to_micros(self.lateness)

    def on_time(self, raw_df: DataFrame) -> DataFrame:
        """Return the clean rows within the allowed lateness, as accepted by the streaming join."""
        return self.clean(raw_df).filter(~self.is_late())


INSPECTION_FEED = Feed(
    name="inspections",
    record_schema=StructType(
        [StructField(name, StringType()) for name in STRING_FIELDS]
        + [StructField(name, DoubleType()) for name in SENSOR_COLUMNS]
    ),
    event_time="timestamp",
    lateness=timedelta(days=35),
    rules=(
        Rule.present("valid_unit_id", "unit_id"),
        Rule.present("valid_timestamp", "timestamp"),
        Rule.present("valid_machine_id", "machine_id"),
        Rule.present("valid_material_batch_id", "material_batch_id"),
        *(Rule.between(*sensor_range) for sensor_range in SENSOR_RANGES),
        *INSPECTION_DOMAIN_RULES.values(),
    ),
)

LABEL_FEED = Feed(
    name="labels",
    record_schema=StructType(
        [
            StructField("unit_id", StringType()),
            StructField(LABEL, LongType()),
            StructField("label_available_date", StringType()),
        ]
    ),
    event_time="label_available_date",
    lateness=timedelta(days=1),
    rules=(
        Rule.present("valid_lbl_unit_id", "unit_id"),
        *LABEL_DOMAIN_RULES.values(),
        Rule.present("valid_lbl_date", "label_available_date"),
    ),
)

FEEDS = (INSPECTION_FEED, LABEL_FEED)
