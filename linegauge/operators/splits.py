"""Training, validation and test periods. Rows are split by time on day boundaries, never at random."""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")
UNUSED = "unused"

# The last split included in each training mode.
TRAINING_MODES = {"train": "train", "train_val": "validation", "train_val_test": "test"}

TRAINING_MONTHS = 36
VALIDATION_MONTHS = 12


def subtract_months(day: date | None, months: int) -> date | None:
    """Subtract `months` from a date, clamping to the last day of the resulting month."""
    if day is None:
        return None
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class SplitWindows:
    """The inclusive end date of each split. Splits that depend on an unknown (None) date are empty."""

    train_end: date | None
    validation_end: date | None
    test_end: date | None = date.max
    training_months: int = TRAINING_MONTHS
    time: str = "timestamp"

    @classmethod
    def rolling(
        cls,
        previous_latest: date | None,
        latest: date | None = date.max,
        validation_months: int = VALIDATION_MONTHS,
    ) -> "SplitWindows":
        """Build windows that test on data newer than the previous dataset and validate on the preceding months."""
        return cls(
            subtract_months(previous_latest, validation_months), previous_latest, latest
        )

    def bounds(self, split: str) -> tuple[date | None, date | None]:
        """Return the inclusive start and end dates of a split."""
        if split == "train":
            return subtract_months(self.train_end, self.training_months), self.train_end
        previous_end, end = {
            "validation": (self.train_end, self.validation_end),
            "test": (self.validation_end, self.test_end),
        }[split]
        return previous_end and previous_end + timedelta(days=1), end

    def covers(
        self, first: str, last: str | None = None, stop_at_midnight: bool = False
    ) -> Column:
        """Return a predicate for rows in one split, or in the splits from `first` through `last`.

        With `stop_at_midnight`, the period ends at 00:00:00 on its last day instead of at the end of that day.
        """
        start = self.bounds(first)[0]
        end = self.bounds(last or first)[1]
        if start is None or end is None:
            return F.lit(False)
        upper_bound_sql = (
            f"<= TIMESTAMP '{end}'"
            if stop_at_midnight
            else f"<= TIMESTAMP '{end} 23:59:59.999999'"
        )
        return F.expr(
            f"`{self.time}` >= TIMESTAMP '{start}' AND `{self.time}` {upper_bound_sql}"
        )

    def split_name(self, stop_at_midnight: bool = False) -> Column:
        """Return the name of each row's split, or `unused` if it is outside all splits."""
        split_cases = [
            F.when(self.covers(split, stop_at_midnight=stop_at_midnight), split)
            for split in SPLITS
        ]
        return F.coalesce(*split_cases, F.lit(UNUSED))

    def assign(
        self, df: DataFrame, first: str = "train", last: str = "test"
    ) -> DataFrame:
        """Filter to the splits from `first` through `last` and add a `split` column."""
        return df.filter(self.covers(first, last)).withColumn(
            "split", self.split_name()
        )

    def in_mode(self, mode: str) -> Column:
        """Return a predicate for a training mode's rows. Splits are contiguous, so their union is one range."""
        if mode not in TRAINING_MODES:
            raise ValueError(
                f"unknown training mode {mode!r}; expected one of {', '.join(TRAINING_MODES)}"
            )
        return self.covers("train", TRAINING_MODES[mode])
