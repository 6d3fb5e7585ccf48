"""Spark SQL string helpers for expressions generated over dozens of columns.

Parsing a SQL expression takes a single JVM call, while building the same expression from
`Column` operators takes one call per operator.
"""

import math
import sys
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float | None) -> str:
    """Return a SQL literal that round-trips to exactly the same double."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double_literal, values))})"


def fill_non_finite(name: str, fill_value: float | None) -> str:
    """Return SQL that casts a column to double and replaces null, NaN and infinite values with `fill_value`."""
    cast_expr = f"double({quoted(name)})"
    return f"if(abs({cast_expr}) <= {double_literal(sys.float_info.max)}, {cast_expr}, {double_literal(fill_value)})"


def finite_or_null(name: str) -> str:
    """Return SQL that casts a column to double and replaces NaN and infinite values with null."""
    return fill_non_finite(name, None)
