"""A keyed merge-on-read table whose upserts write only the changed rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.operators.changes import get_latest_per_key, validate_primary_key
from linegauge.sources.versioned import VersionedTable


class UpsertedTable:
    """A table that stores each upsert as a version and returns the latest row per key on read.

    `number_column` holds the 1-based version that wrote each row. To bound read cost, the table is
    compacted into a full snapshot every `most_layers` upserts.
    """

    def __init__(
        self,
        layers: VersionedTable,
        keys: Sequence[str],
        number_column: str,
        most_layers: int = 30,
    ):
        self.layers = layers
        self.keys = keys
        self.number_column = number_column
        self.most_layers = most_layers

    def upserts(self) -> int:
        """Return the number of committed upserts."""
        return self.layers.latest() or 0

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key. `key_filter` may filter by key before the versions are merged."""
        return get_latest_per_key(
            key_filter(self.layers.read_appended(self._base())),
            self.keys,
            self.number_column,
        )

    def upsert(self, df: DataFrame) -> int:
        """Insert or replace rows and return the new version. Keys must be non-null and unique."""
        version, base_version = self.upserts() + 1, self._base()
        df = df.withColumn(self.number_column, F.lit(version).cast("long"))
        if version - base_version >= self.most_layers:
            df = get_latest_per_key(
                self.layers.read_appended(base_version).unionByName(df),
                self.keys,
                self.number_column,
            )
            base_version = version

        def validate_and_describe(written_df: DataFrame) -> dict:
            validate_primary_key(written_df, self.keys)
            return {"base": base_version}

        return self.layers.write(df, version, validate_and_describe)

    def _base(self) -> int:
        """Return the latest version that contains a full snapshot."""
        return self.layers.properties()["base"] if self.upserts() else 1
