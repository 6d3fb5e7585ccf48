"""Primary key validation, deduplication and change data capture (CDC) between table snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from linegauge.functions.sql_text import quoted

# Relative or absolute tolerance for doubles, to ignore differences caused by summation order.
_FLOAT_TOLERANCE = 1e-9


def validate_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ValueError if any key is null or duplicated."""
    violation_sql = " OR ".join(
        ["count > 1", *(f"{quoted(name)} IS NULL" for name in keys)]
    )
    violation = df.groupBy(*keys).count().filter(violation_sql).first()
    if violation:
        raise ValueError(f"keys must be filled and unique, but found {violation}")


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest `order_col` for each key, using map-side aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(df.columns)


def get_rows_to_upsert(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `new_df` that have a new key or changed values."""
    joined_df, is_changed = _join_old_and_new(old_df, new_df, keys, "right")
    return (
        joined_df.filter(F.isnull("_old") | is_changed)
        .select(*keys, "_new.*")
        .select(new_df.columns)
    )


def build_change_feed(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change records from `old_df` to `new_df`: key columns, `change_type` and value columns.

    `change_type` is `insert`, `delete`, `update_before` or `update_after`; each update produces two
    rows. The comparison is null-safe and ignores floating-point noise.
    """
    joined_df, is_changed = _join_old_and_new(old_df, new_df, keys, "full")

    def build_change_record(change_type: str, values_col: str) -> Column:
        return F.struct(
            F.lit(change_type).alias("change_type"), F.col(values_col).alias("_values")
        )

    changes = (
        F.when(F.isnull("_old"), F.array(build_change_record("insert", "_new")))
        .when(F.isnull("_new"), F.array(build_change_record("delete", "_old")))
        .when(
            is_changed,
            F.array(
                build_change_record("update_before", "_old"),
                build_change_record("update_after", "_new"),
            ),
        )
    )
    return joined_df.select(*keys, F.inline(changes)).select(
        *keys, "change_type", "_values.*"
    )


def _join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], how: str
) -> tuple[DataFrame, Column]:
    value_fields = [field for field in new_df.schema if field.name not in keys]
    values = F.struct(*(field.name for field in value_fields))
    joined_df = old_df.select(*keys, values.alias("_old")).join(
        new_df.select(*keys, values.alias("_new")), list(keys), how
    )
    return joined_df, ~F.expr(" AND ".join(map(_unchanged_sql, value_fields)))


def _unchanged_sql(field: StructField) -> str:
    old = f"_old.{quoted(field.name)}"
    new = f"_new.{quoted(field.name)}"
    if not isinstance(field.dataType, DoubleType):
        return f"{old} <=> {new}"
    return f"({old} <=> {new} OR (abs({old} - {new}) / greatest(abs({old}), 1) <= {_FLOAT_TOLERANCE}D) IS TRUE)"
