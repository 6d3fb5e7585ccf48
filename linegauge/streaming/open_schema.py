"""Ingest JSON lines with schema evolution, so new sensor fields are added to the raw table automatically."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linegauge.domain.feeds import INGESTION_TIMESTAMP
from linegauge.functions.sql_text import quoted, text_literal
from linegauge.operators.per_column import aggregate_per_column
from linegauge.sources.landing import (
    resolve_field_types,
    parse_record,
    stream_lines,
    infer_value_types,
)
from linegauge.sources.small import collect_bounded, create_small_df
from linegauge.sources.versioned import VersionedTable
from linegauge.streaming.runtime import (
    batch_sink,
    run_available_now,
    default_batch_bytes,
)

_LINE_COLUMN = "source_line"
_AUDIT_COLUMNS = (INGESTION_TIMESTAMP, "source_file", _LINE_COLUMN)
# Arrays and objects are parsed one level deep; deeper values remain JSON strings.
_NESTED_TYPES = {"array": "ARRAY<STRING>", "struct": "MAP<STRING, STRING>"}


class Field(NamedTuple):
    """A JSON field. `column` equals `name` unless that would collide case-insensitively with another column."""

    name: str
    column: str
    kinds: list[str]
    data_type: str


@dataclass(frozen=True)
class EvolvingSchemaTable:
    """A raw table with one typed column for every field seen so far.

    Each micro-batch evolves the schema from its own lines, so no file is read twice for inference.
    Rows retain their `source_line`. When a field's type changes, older values are reparsed from it
    on read, so no data is lost or rewritten.
    """

    spark: SparkSession
    path: str

    @property
    def _batches(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path)

    def fields(self, batch_id: int | None = None) -> list[Field]:
        """Return the fields known as of a micro-batch (the latest by default), with newer fields last."""
        if batch_id is None and not self._batches.versions():
            return []
        return [Field(*field) for field in self._batches.properties(batch_id)["fields"]]

    def ingest(self, landing_path: str) -> None:
        """Append each line of the new files in `landing_path` exactly once. Malformed lines get all-null fields."""
        lines = stream_lines(self.spark, landing_path, default_batch_bytes(self.spark))
        run_available_now(batch_sink(lines, self.path, self._append))

    def read(self) -> DataFrame:
        """Read all rows with the latest schema, including `ingestion_timestamp`, `source_file` and `source_line`."""
        latest_fields = self.fields()
        batches_by_changes = {}
        for batch_id in self._batches.versions():
            changed_names = tuple(
                old.name
                for old, new in zip(self.fields(batch_id), latest_fields)
                if old.data_type != new.data_type
            )
            batches_by_changes.setdefault(changed_names, []).append(batch_id)
        df = self._batches.read_versions(batches_by_changes.pop((), [0]))
        for changed_names, batch_ids in batches_by_changes.items():
            changed_fields = [
                field for field in latest_fields if field.name in changed_names
            ]
            df = df.unionByName(
                _with_parsed_fields(
                    self._batches.read_versions(batch_ids), changed_fields
                ),
                allowMissingColumns=True,
            )
        return df

    def field_figures(self) -> DataFrame:
        """Compute statistics per `source_file` and `field_name`.

        Returns `data_type`, `row_count`, `value_count` and, for numeric fields, `number_sum`.
        """
        fields_by_column = {field.column: field for field in self.fields()}
        if not fields_by_column:
            stats_ddl = "row_count BIGINT, value_count BIGINT, number_sum DOUBLE"
            return create_small_df(
                self.spark,
                [],
                f"source_file STRING, field_name STRING, data_type STRING, {stats_ddl}",
            )

        def build_stat_exprs(column: str) -> dict[str, str]:
            field = fields_by_column[column]
            is_numeric = field.data_type in ("bigint", "double")
            return {
                "field_name": text_literal(field.name),
                "data_type": text_literal(field.data_type),
                "row_count": "count(*)",
                "value_count": f"count({quoted(column)})",
                "number_sum": (
                    f"sum(double({quoted(column)}))" if is_numeric else "double(NULL)"
                ),
            }

        return aggregate_per_column(
            self.read(), list(fields_by_column), build_stat_exprs, by=["source_file"]
        ).drop("column_name")

    def _append(self, lines: DataFrame, batch_id: int) -> None:
        fields = self._widened(self.fields(batch_id - 1) if batch_id else [], lines)
        raw_df = lines.select(F.current_timestamp(), "source_file", "line").toDF(
            *_AUDIT_COLUMNS
        )
        typed_df = _with_parsed_fields(raw_df, fields).selectExpr(
            *(quoted(field.column) for field in fields), *_AUDIT_COLUMNS
        )
        self._batches.write(
            typed_df, batch_id, describe=lambda written_df: {"fields": fields}
        )

    def _widened(self, known_fields: list[Field], lines: DataFrame) -> list[Field]:
        known_types = [
            (field.name, value_type)
            for field in known_fields
            for value_type in field.kinds or [None]
        ]
        value_types = infer_value_types(lines).union(
            create_small_df(self.spark, known_types, "field_name STRING, kind STRING")
        )
        resolved = {
            row.field_name: row
            for row in collect_bounded(resolve_field_types(value_types), "fields")
        }
        columns = {field.name: field.column for field in known_fields}
        used_names = {
            column.lower() for column in ("", *_AUDIT_COLUMNS, *columns.values())
        }
        for name in sorted(resolved.keys() - columns.keys()):
            candidates = (
                f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1)
            )
            columns[name] = next(
                column for column in candidates if column.lower() not in used_names
            )
            used_names.add(columns[name].lower())
        return [
            Field(name, column, resolved[name].kinds, resolved[name].data_type)
            for name, column in columns.items()
        ]


def _with_parsed_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse `fields` from each source line. Values are read as strings first, so a bad one cannot affect the others."""
    raw_values = parse_record(
        _LINE_COLUMN,
        StructType([StructField(field.name, StringType()) for field in fields]),
    )
    # Address fields by position, since their names may differ only in case.
    raw_values = raw_values.cast(
        StructType(
            [StructField(f"f{index}", StringType()) for index in range(len(fields))]
        )
    )

    def cast_field(index: int, data_type: str) -> Column:
        raw_value = F.col(f"{_LINE_COLUMN}.texts.f{index}")
        return (
            F.from_json(raw_value, _NESTED_TYPES[data_type])
            if data_type in _NESTED_TYPES
            else raw_value.try_cast(data_type)
        )

    columns = {
        field.column: cast_field(index, field.data_type)
        for index, field in enumerate(fields)
    }
    # Exploding a single-element array stops the optimizer from inlining the parse expression into every field.
    parsed_df = df.withColumn(
        _LINE_COLUMN,
        F.explode(
            F.array(
                F.struct(F.col(_LINE_COLUMN).alias("line"), raw_values.alias("texts"))
            )
        ),
    )
    return parsed_df.withColumns(
        columns | {_LINE_COLUMN: F.col(f"{_LINE_COLUMN}.line")}
    )
