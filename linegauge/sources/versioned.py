"""Parquet tables with numbered, immutable versions.

    table/data/<random name>/       the data files of one write
    table/manifest/<version>.json   the version's data folder, schema and properties

The manifest entry is written last and is the only source of truth for readers, so a failed or rejected
write is never visible and cannot corrupt an earlier version. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linegauge.sources.records import NumberedRecordStore

MetadataFn = Callable[[DataFrame], dict]

# All versions are retained, so compression ratio matters more than compression speed.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table whose versions can be read as full snapshots or as incremental appends."""

    spark: SparkSession
    path: str

    @property
    def _manifest(self) -> NumberedRecordStore:
        return NumberedRecordStore(self.spark, f"{self.path}/manifest")

    def versions(self) -> list[int]:
        return self._manifest.numbers()

    def latest(self) -> int | None:
        return self._manifest.latest()

    def has(self, version: int) -> bool:
        return self._manifest.has(version)

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        describe: MetadataFn | None = None,
    ) -> int:
        """Write the next version, starting from 0, and return its number.

        Passing `version` makes the write idempotent: an existing version is left unchanged. `describe`
        is called on the written rows before they are committed. It returns properties to store in the
        manifest, or raises to abort the commit.
        """
        if version is not None and self.has(version):
            return version
        folder = self.new_folder()
        df.write.parquet(folder, compression=COMPRESSION)
        return self.publish(folder, df.schema, version, describe)

    def new_folder(self) -> str:
        """Return a unique data folder path that is invisible to readers until it is published."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def publish(
        self,
        folder: str,
        schema: StructType,
        version: int | None = None,
        describe: MetadataFn | None = None,
    ) -> int:
        """Commit Parquet files already written under a `new_folder` path and return the version."""
        properties = (
            describe(self.spark.read.schema(schema).parquet(folder)) if describe else {}
        )
        if version is None:
            version = self._manifest.next_number()
        entry = {
            "version": version,
            "written_at": datetime.now(UTC),
            "folder": folder.removeprefix(f"{self.path}/"),
            "schema": schema.json(),
        }
        self._manifest.write(version, properties | entry)
        return version

    def properties(self, version: int | None = None) -> dict:
        """Return the manifest entry for a version, defaulting to the latest."""
        resolved_version = self.latest() if version is None else version
        if resolved_version is None or not self.has(resolved_version):
            raise LookupError(
                f"{self.path} has no version {'yet' if version is None else version}"
            )
        return self._manifest.read(resolved_version)

    def history(self, properties_ddl: str) -> DataFrame:
        """Return one row per version with `version`, `written_at` and the columns in `properties_ddl`."""
        return self.spark.read.schema(
            f"version BIGINT, written_at TIMESTAMP, {properties_ddl}"
        ).json(self._manifest.path)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a single version, defaulting to the latest."""
        return self._read([self.properties(version)])

    def read_appended(self, start_version: int = 0) -> DataFrame:
        """Read the union of all versions from `start_version` onwards."""
        return self.read_versions(
            [version for version in self.versions() if version >= start_version]
            or [start_version]
        )

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the union of the given versions, using the schema of the last one."""
        return self._read([self.properties(version) for version in versions])

    def _read(self, entries: Sequence[dict]) -> DataFrame:
        schema = StructType.fromJson(json.loads(entries[-1]["schema"]))
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{entry['folder']}" for entry in entries)
        )
