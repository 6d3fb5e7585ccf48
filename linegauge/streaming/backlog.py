"""Backlog statistics for a raw table, computed in one aggregation before the stream join starts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.domain.feeds import INGESTION_TIMESTAMP
from linegauge.operators.skew import hash_bucket

# Spark's file source processes files in modification time order.
_FILE_MTIME_EXPR = "unix_millis(_metadata.file_modification_time)"
_MAX_STEPS = 256


class _BacklogFile(NamedTuple):
    written: int
    size: int
    first_arrival: int
    last_arrival: int


@dataclass(frozen=True)
class Backlog:
    """Pending files in processing order, and row counts per key hash bucket. Arrival times are epoch microseconds."""

    files: Sequence[_BacklogFile]
    slot_rows: Mapping[int, int]

    @classmethod
    def of(cls, raw_df: DataFrame, min_mtime_ms: int) -> Self:
        file_key = F.struct(
            F.expr(_FILE_MTIME_EXPR),
            "_metadata.file_size",
            F.xxhash64("_metadata.file_path"),
        )
        stats = (
            raw_df.filter(f"{_FILE_MTIME_EXPR} >= {min_mtime_ms}")
            .withColumns(
                {
                    "file": file_key,
                    "slot": hash_bucket("unit_id"),
                    "at": F.unix_micros(INGESTION_TIMESTAMP),
                }
            )
            .groupingSets([["file"], ["slot"]], "file", "slot")
            .agg(F.count("unit_id"), F.min("at"), F.max("at"))
            .collect()
        )
        return cls(
            files=sorted(
                _BacklogFile(*file[:2], first, last)
                for file, _, _, first, last in stats
                if file
            ),
            slot_rows={
                bucket: row_count for file, bucket, row_count, _, _ in stats if not file
            },
        )

    @property
    def size(self) -> int:
        return sum(file.size for file in self.files)

    @property
    def last_arrival(self) -> int | None:
        return max((file.last_arrival for file in self.files), default=None)

    def settled_arrival(self) -> str:
        """Build a SQL expression for the earliest arrival time in a row's file or any file processed after it.

        Watermarking on this instead of each row's own arrival time never drops rows as late, regardless
        of micro-batch boundaries and even if the files are not in arrival order.
        """
        min_arrivals = accumulate(
            (file.first_arrival for file in reversed(self.files)), min
        )
        steps = sorted(
            dict(
                zip((file.written for file in reversed(self.files)), min_arrivals)
            ).items()
        )
        if not steps:
            return INGESTION_TIMESTAMP
        # The result must be nullable like the ingestion timestamp, because the join's state schema records nullability.
        return f"nvl2({INGESTION_TIMESTAMP}, timestamp_micros({_build_step_expr(steps[:: len(steps) // _MAX_STEPS + 1])}), NULL)"


def _build_step_expr(steps: Sequence[tuple[int, int]]) -> str:
    if len(steps) == 1:
        return f"{steps[0][1]}L"
    earlier = steps[: len(steps) // 2]
    later = steps[len(steps) // 2 :]
    return f"if({_FILE_MTIME_EXPR} < {later[0][0]}L, {_build_step_expr(earlier)}, {_build_step_expr(later)})"
