"""Arithmetic that is safe with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float
) -> Column:
    """Return `numerator / denominator`, or `default` if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def floor_step_index(value: Column, num_steps: int) -> Column:
    """Return the largest `k` such that `k / num_steps <= value`.

    Comparing against the nearest bin edge avoids the floating-point error in `floor(value * num_steps)`,
    which returns 28 instead of 29 for 0.29 with 100 steps.
    """
    nearest_index = F.rint(value * num_steps).cast("long")
    return F.when(value >= nearest_index / num_steps, nearest_index).otherwise(
        nearest_index - 1
    )


def ceil_step_index(value: Column, num_steps: int) -> Column:
    """Return the smallest `k` such that `value <= k / num_steps`."""
    return -floor_step_index(-value, num_steps)
