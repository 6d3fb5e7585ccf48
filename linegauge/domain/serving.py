"""The serving table: one row per machine, holding the features that live scoring looks up."""

from pyspark.sql import DataFrame, SparkSession

from linegauge.operators.changes import get_rows_to_upsert, get_latest_per_key
from linegauge.sources.scratch import materialize
from linegauge.sources.upserted import UpsertedTable
from linegauge.sources.versioned import VersionedTable

_KEY = ["machine_id"]


class ServingTable:
    def __init__(self, spark: SparkSession, path: str):
        self.rows = UpsertedTable(
            VersionedTable(spark, path), _KEY, number_column="publish_no"
        )

    def read(self) -> DataFrame:
        """Return each machine's current row, with the 1-based `publish_no` that last changed it."""
        return self.rows.read()

    def publish(self, features: DataFrame) -> int | None:
        """Upsert each machine's latest feature row if it is new or has changed.

        Returns the publish number, or None if there was nothing to write.
        """
        latest_features = get_latest_per_key(features, _KEY, "timestamp")
        if not self.rows.upserts():
            return self.rows.upsert(latest_features)
        updates = materialize(
            get_rows_to_upsert(self.read(), latest_features, _KEY), "changed-machines"
        )
        return None if updates.isEmpty() else self.rows.upsert(updates)
