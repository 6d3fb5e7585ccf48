"""Approximate and exact quantiles of many columns at once, without shuffling the input rows.

Non-finite values are ignored, and quantiles are always observed values, never interpolated.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegauge.functions.sql_text import (
    double_array,
    double_literal,
    finite_or_null,
    quoted,
    text_literal,
)
from linegauge.operators.per_column import aggregate_per_shard
from linegauge.sources.small import create_small_df

# A KLL sketch of this size is exact up to this many values. Beyond that, rank error is about 0.015%.
SKETCH_SIZE = 8192
# Number of quantile points that represent each sketch in a weighted merge.
_POINTS = 4000


def sketches(
    rows: DataFrame,
    value_exprs: Mapping[str, str],
    by: Sequence[str] = (),
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """Return `column_name`, `row_count`, `value_count` and a KLL `sketch` per group and named SQL expression."""
    # Project the inputs first: projections are compiled, whereas sketch arguments are interpreted per row.
    input_cols = {name: f"_value{index}" for index, name in enumerate(value_exprs)}
    projected_df = rows.select(
        *by,
        *(
            F.expr(f"{value_exprs[name]} AS {column}")
            for name, column in input_cols.items()
        ),
    )

    def build_agg_exprs(name: str) -> dict[str, str]:
        return {
            "row_count": "count(*)",
            "sketch": f"kll_sketch_agg_double({input_cols[name]}, {size})",
        }

    return (
        aggregate_per_shard(projected_df, list(value_exprs), build_agg_exprs, by)
        .groupBy(*by, "column_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr(f"kll_merge_agg_double(sketch, {size}) AS sketch"),
        )
        .selectExpr("*", "kll_sketch_get_n_double(sketch) AS value_count")
    )


def sketch_quantiles_sql(probabilities: Sequence[float]) -> str:
    """Build SQL that returns an array of quantiles from the `sketch` column, or null if the sketch is empty."""
    return f"if(value_count > 0, kll_sketch_get_quantile_double(sketch, {double_array(probabilities)}), NULL)"


def sketched_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's `approx_median` and exact `value_count` and `missing_count` in one scan."""
    names_df = create_small_df(
        rows.sparkSession, [[name] for name in columns], "column_name STRING"
    )
    return names_df.join(
        sketches(rows, {name: finite_or_null(name) for name in columns}),
        "column_name",
        "left",
    ).selectExpr(
        "column_name",
        "zeroifnull(value_count) AS value_count",
        "zeroifnull(row_count - value_count) AS missing_count",
        f"{sketch_quantiles_sql([0.5])}[0] AS approx_median",
    )


def weighted_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    count_predicates: Mapping[str, str],
) -> DataFrame:
    """Compute named quantiles of `value` per group in one pass, counting each row `weight` times.

    Rank error is at most 0.04% of the total weight. The result also has the exact `max_value` and
    the exact weighted row count for each named SQL condition in `count_predicates`.

    Sketches do not support weights, so each row is added to one sketch per set bit of its weight. The
    sketches are then merged using evenly spaced quantile points, each weighted by its sketch's total weight.
    """
    grid_sql = double_array(index / _POINTS for index in range(1, _POINTS + 1))
    bit_sketches_df = (
        rows.withColumn(
            "_digit", F.expr("explode(sequence(0, length(bin(weight)) - 1))")
        )
        .filter("getbit(weight, _digit) = 1")
        .groupBy(*by, "_digit")
        .agg(
            F.expr(f"percentile_approx(value, {grid_sql}) AS _points"),
            F.expr("double(shiftleft(count(*), _digit)) AS _worth"),
            F.max("value").alias("max_value"),
            *(
                F.expr(f"shiftleft(count_if({predicate}), _digit)").alias(name)
                for name, predicate in count_predicates.items()
            ),
        )
    )
    group_window = Window.partitionBy(*by)
    weighted_cdf = F.sum("_worth").over(group_window.orderBy("value")) / F.sum(
        "_worth"
    ).over(group_window)
    return (
        bit_sketches_df.selectExpr(
            "* EXCEPT (_points)", "posexplode(_points) AS (_point, value)"
        )
        .withColumn("_reached", weighted_cdf)
        .groupBy(*by)
        .agg(
            *(
                F.expr(f"sum({quoted(name)}) FILTER (WHERE _point = 0)").alias(name)
                for name in count_predicates
            ),
            *(
                F.expr(f"min(value) FILTER (WHERE _reached >= {probability}D)").alias(
                    name
                )
                for name, probability in probabilities.items()
            ),
            F.max("max_value").alias("max_value"),
        )
    )


class _MedianBracket(NamedTuple):
    """Estimated bounds on the median. If it is strictly between them, `share` is its relative rank in that range."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 0.5
    is_narrow: bool = False


# A value's position relative to a bracket, encoded as sign(x - low) + sign(x - high).
_BELOW, _BETWEEN = -2, 0


def lower_medians(
    rows: DataFrame,
    columns: Sequence[str],
    size: int = SKETCH_SIZE,
    most_values: int = 10_000,
) -> dict[str, float | None]:
    """Return the exact lower median of each column, or None for a column with no finite values.

    One scan estimates a bracket around each median from a sketch, and the next counts the values below,
    inside and above it. If the bracket is expected to hold at most `most_values` values, each distinct
    value is counted, which gives the median; otherwise the bracket is narrowed again. This takes two
    scans for up to ten million rows, and two more for each further factor of a thousand.
    """
    medians: dict[str, float | None] = dict.fromkeys(columns)
    pending = dict.fromkeys(columns, _MedianBracket())
    while pending:
        brackets = _narrow(rows, pending, size, most_values)
        pending = {}
        for name, histogram in _compute_histograms(rows, brackets).items():
            position, value, relative_rank = _find_median_entry(histogram)
            if value is not None:
                medians[name] = value
            elif position == _BETWEEN:
                pending[name] = brackets[name]._replace(share=relative_rank)
            else:
                # The randomised sketch missed the median, so retry on the side indicated by the exact counts.
                low, high = brackets[name][:2]
                pending[name] = (
                    _MedianBracket(high=low, share=relative_rank)
                    if position == _BELOW
                    else _MedianBracket(low=high, share=relative_rank)
                )
    return medians


def _narrow(
    rows: DataFrame, brackets: dict[str, _MedianBracket], size: int, most_values: int
) -> dict[str, _MedianBracket]:
    margin = 4 / size
    in_bracket_exprs, when_clauses = {}, []
    for name, (low, high, relative_rank, _) in brackets.items():
        x = f"double({quoted(name)})"
        in_bracket_exprs[name] = (
            f"if({x} > {double_literal(low)} AND {x} < {double_literal(high)}, {x}, NULL)"
        )
        when_clauses.append(
            f"WHEN {text_literal(name)} THEN {sketch_quantiles_sql([max(relative_rank - margin, 0), min(relative_rank + margin, 1)])}"
        )
    bounds_df = sketches(rows, in_bracket_exprs, size=size).filter("value_count > 0")
    bounds_df = bounds_df.selectExpr(
        "column_name", "value_count", f"CASE column_name {' '.join(when_clauses)} END"
    )
    return {
        name: _MedianBracket(*bounds, is_narrow=2 * margin * count <= most_values)
        for name, count, bounds in bounds_df.collect()
    }


def _compute_histograms(
    rows: DataFrame, brackets: dict[str, _MedianBracket]
) -> dict[str, list[tuple]]:
    """Return sorted (position, value, count) entries per column. The value is null if the entry covers a range."""
    if not brackets:
        return {}
    names = list(brackets)
    lows, highs, _, narrow_flags = zip(*brackets.values())
    keep_value_sql = f"x IN (low, high) OR x BETWEEN low AND high AND array({', '.join(map(str, narrow_flags))})[i]"
    counts_df = (
        rows.selectExpr(
            f"posexplode(array({', '.join(f'double({quoted(name)})' for name in names)})) AS (i, x)"
        )
        .filter(f"{finite_or_null('x')} IS NOT NULL")
        .selectExpr(
            "*", f"{double_array(lows)}[i] AS low", f"{double_array(highs)}[i] AS high"
        )
        .groupBy(
            "i",
            F.expr("int(sign(x - low) + sign(x - high))"),
            F.expr(f"if({keep_value_sql}, x, NULL)"),
        )
        .count()
    )
    histograms = defaultdict(list)
    for index, *entry in sorted(counts_df.collect()):
        histograms[names[index]].append(entry)
    return histograms


def _find_median_entry(histogram: list[tuple]) -> tuple[int, float | None, float]:
    """Return the position and value of the entry containing the lower median, and the median's relative rank in it."""
    rank = (sum(count for _, _, count in histogram) + 1) // 2
    for position, value, count in histogram:
        if rank <= count:
            break
        rank -= count
    return position, value, (rank - 0.5) / count
