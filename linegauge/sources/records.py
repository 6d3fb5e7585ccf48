"""A write-once store of small, numbered JSON records in a folder."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from linegauge.sources import files


@dataclass(frozen=True)
class NumberedRecordStore:
    spark: SparkSession
    path: str

    def numbers(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def latest(self) -> int | None:
        return max(self.numbers(), default=None)

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def has(self, number: int) -> bool:
        return files.exists(self.spark, self._file(number))

    def read(self, number: int) -> dict:
        return json.loads(files.read_text(self.spark, self._file(number)))

    def write(self, number: int, record: dict) -> None:
        """Write a record with dates and times in ISO 8601 format. Raise `FileExistsError` if `number` is in use."""
        text = json.dumps(record, default=lambda value: value.isoformat())
        files.publish_text(self.spark, self._file(number), text)

    def _file(self, number: int) -> str:
        return f"{self.path}/{number}.json"
