"""Helpers for accessing the results of predefined queries in tests."""

import pyarrow as pa
import pytest
from pyspark.sql import Row


def with_query_result(query: str):
    """Parametrize the decorated test so its `result` fixture returns the result of `query`."""
    return pytest.mark.parametrize("result", [query], indirect=True)


def as_rows(table: pa.Table) -> list[Row]:
    return [Row(**record) for record in table.to_pylist()]
