import math
from datetime import datetime

from pyspark.sql import functions as F

from linegauge.functions.numbers import (
    floor_to_multiple,
    ceil_step_index,
    floor_step_index,
)
from linegauge.functions.sql_text import (
    double_literal,
    fill_non_finite,
    quoted,
    text_literal,
)
from linegauge.functions.times import with_parsed_timestamp
from linegauge.sources.small import create_small_df


def test_timestamp_parsing_returns_utc_or_null(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02-29 10:11:12": datetime(2024, 2, 29, 10, 11, 12),
        "2024-02-29T10:11:12.5Z": datetime(2024, 2, 29, 10, 11, 12, 500000),
        " 2024-02-29T10:11:12.000001  ": datetime(2024, 2, 29, 10, 11, 12, 1),
        "2024-01-01T01:00:00+02:00": datetime(2023, 12, 31, 23),
        "2024-01-01T01:00:00-03:30": datetime(2024, 1, 1, 4, 30),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2024",
        "10:11:12",
        "27/11/2021 14:05",
        "2023-02-29",
        "2024-01-01 24:00:00",
    ]
    expected |= dict.fromkeys(
        [*invalid_inputs, "0000-00-00 00:00:00", "2024-01-01T01:00:00+99:00"]
    )
    df = create_small_df(
        spark, [(text, text) for text in expected], "text STRING, time STRING"
    )
    assert dict(with_parsed_timestamp(df, "time").collect()) == expected


def test_step_indices_are_exact_at_decimal_boundaries(spark):
    values = [
        value
        for k in range(101)
        for value in (math.nextafter(k / 100, -1), k / 100, math.nextafter(k / 100, 2))
    ]
    df = create_small_df(spark, [[value] for value in values], "x DOUBLE")
    for x, floor_index, ceil_index in df.select(
        "x", floor_step_index(df.x, 100), ceil_step_index(df.x, 100)
    ).collect():
        assert floor_index == max(k for k in range(-1, 102) if k / 100 <= x)
        assert ceil_index == min(k for k in range(-1, 102) if x <= k / 100)


def test_floor_to_multiple_rounds_negative_numbers_down(spark):
    rows = spark.range(-4, 4).select(floor_to_multiple(F.col("id"), 3)).collect()
    assert [row[0] for row in rows] == [-6, -3, -3, -3, 0, 0, 0, 3]


def test_generated_sql_preserves_special_characters_and_extreme_values(spark):
    column_name = "a `b`.c"
    text = "it's \\n ${spark.app.name} 再検査\n"
    numbers = [0.1 + 0.2, -1e-320, 1e300, -math.inf, None]
    row = (
        spark.range(1)
        .selectExpr(
            f"{text_literal(text)} AS {quoted(column_name)}",
            *map(double_literal, numbers),
        )
        .first()
    )
    assert row[column_name] == text
    assert list(row[1:]) == numbers


def test_fill_non_finite_replaces_only_null_nan_and_infinity(spark):
    df = create_small_df(
        spark,
        [[x] for x in (1.5, 1.7e308, None, math.nan, math.inf, -math.inf)],
        "x DOUBLE",
    )
    assert [row[0] for row in df.selectExpr(fill_non_finite("x", -7)).collect()] == [
        1.5,
        1.7e308,
        -7,
        -7,
        -7,
        -7,
    ]
