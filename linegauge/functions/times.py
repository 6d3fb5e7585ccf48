"""Timestamp parsing, truncation and bucketing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A date, optionally followed by a time with optional fractional seconds and UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^ *\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)? *\z"
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp string, returning null for anything else, including invalid dates.

    The regex rejects partial values that a plain cast would accept, such as a year alone, or a time
    that would default to today's date.
    """
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(text))


def with_parsed_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Replace a string column with its parsed timestamp.

    Exploding a one-element array leaves the rows unchanged, but stops the optimizer from inlining the
    parse expression into every downstream filter and join condition, so each string is parsed once.
    """
    return df.withColumn(column, F.explode(F.array(parse_iso_timestamp(F.col(column)))))


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(timestamp, "month")


def time_bucket(epoch_micros: Column, width: timedelta) -> Column:
    """Return the fixed-width bucket index of a timestamp. The index is non-decreasing in time."""
    return F.floor(epoch_micros / to_micros(width))
