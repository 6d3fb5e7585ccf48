"""Conversion of small datasets, such as rules and model terms, between Python objects and DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few sequences or mappings, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    columns = {name: [record[name] for record in records] for name in schema.names}
    return spark.createDataFrame(pa.table(columns), schema)


def collect_bounded(df: DataFrame, description: str, most: int = 10_000) -> list[Row]:
    """Collect all rows to the driver. Raise `ValueError` rather than truncate if the count exceeds `most`."""
    rows = df.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"expected at most {most} {description}")
    return rows
