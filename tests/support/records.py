"""Synthetic inspection and label records for tests."""

import random
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from linegauge.domain.feeds import (
    INSPECTION_FEED,
    SENSOR_COLUMNS,
    SENSOR_RANGES,
    LABEL_FEED,
    Feed,
)
from linegauge.domain.history import History
from linegauge.sources.small import create_small_df

START = datetime(2024, 3, 1)


def day(days: float, **timedelta_kwargs) -> datetime:
    return START + timedelta(days=days, **timedelta_kwargs)


def inspection(
    unit_id: str | None, time: datetime, arrived: datetime | None = None, **changes
) -> dict:
    """Build a raw inspection record with valid defaults, overridden by `changes`.

    The ingestion timestamp (`arrived`) defaults to the event time.
    """
    return {
        "unit_id": unit_id,
        "timestamp": time.isoformat(),
        "machine_id": "MCH_1",
        "material_batch_id": "lot",
        "line_id": "LINE_A",
        "shift": "night",
        "supplier_id": "SUP_BETA",
        **dict.fromkeys(SENSOR_COLUMNS, 1.0),
        **{sensor: (low + high) / 2 for _, sensor, low, high in SENSOR_RANGES},
        "ingestion_timestamp": arrived or time,
        "source_file": "inspections.json",
        **changes,
    }


def verdict(
    unit_id: str | None,
    time: datetime,
    defective: int | None = 0,
    arrived: datetime | None = None,
) -> dict:
    return {
        "unit_id": unit_id,
        "is_defective": defective,
        "label_available_date": time.isoformat(),
        "ingestion_timestamp": arrived or time,
        "source_file": "labels.json",
    }


def raw_rows(spark: SparkSession, feed: Feed, records: list[dict]) -> DataFrame:
    return create_small_df(spark, records, feed.raw_schema).coalesce(2)


def make_history(
    spark: SparkSession, inspections: list[dict], labels: list[dict]
) -> History:
    return History(
        raw_rows(spark, INSPECTION_FEED, inspections),
        raw_rows(spark, LABEL_FEED, labels),
    )


def make_production_records(
    start: datetime, end: datetime, num_units: int, vibration_offset: float = 0.0
) -> tuple[list[dict], list[dict]]:
    """Generate inspections and labels for units evenly spaced between `start` and `end`.

    Defects correlate with vibration, and each label becomes available three days later.
    """
    rng = random.Random(start.isoformat())
    inspections, labels = [], []
    for i in range(num_units):
        unit_id = f"{start:%Y%m%d}-{i}"
        time = start + (end - start) * i / num_units
        base_vibration = rng.uniform(1, 9)
        inspections.append(
            inspection(
                unit_id,
                time.replace(hour=0, minute=time.hour * 2),
                vibration_mm_s=base_vibration + vibration_offset,
                cycle_time_s=rng.choice(
                    [None, rng.uniform(30, 50), rng.uniform(30, 50)]
                ),
                humidity_pct=rng.uniform(30, 70),
                shift=rng.choice(["morning", "night"]),
            )
        )
        labels.append(
            verdict(
                unit_id,
                time + timedelta(days=3),
                int(base_vibration + rng.gauss(0, 1) > 7),
            )
        )
    return inspections, labels
