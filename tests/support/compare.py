"""Helpers for running SQL definitions in DuckDB and comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from linegauge.plans.catalog import load_sql_definition


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against the Parquet tables in `data_dir`."""
    return run_sql(load_sql_definition(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, including duplicates, in any row order. Doubles use a 1e-9 tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _close(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {expected_row}"


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by the exactly compared columns first, so floating-point error cannot change the order."""
    inexact_cols = [
        field.name
        for field in table.schema
        if pa.types.is_floating(field.type) or pa.types.is_list(field.type)
    ]
    sort_cols = [
        name for name in table.column_names if name not in inexact_cols
    ] + inexact_cols
    return sorted(
        table.to_pylist(), key=lambda row: [_sort_key(row[name]) for name in sort_cols]
    )


def _sort_key(value) -> str:
    if isinstance(value, list):
        return ",".join(map(_sort_key, value))
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
