"""Feature preprocessing: imputation, one-hot encoding, feature variances and class weights.

All statistics are fitted on the training data in a few scans and applied as plain SQL expressions.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from linegauge.functions.sql_text import (
    fill_non_finite,
    finite_or_null,
    quoted,
    text_literal,
)
from linegauge.operators.per_column import aggregate_per_column
from linegauge.operators.quantiles import lower_medians, sketched_medians
from linegauge.session import run_concurrently
from linegauge.sources.small import collect_bounded

UNKNOWN_CATEGORY = "__unknown"

Categories = dict[str, list[str]]


def _compute_approx_medians(
    training: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    return dict(
        sketched_medians(training, columns)
        .select("column_name", "approx_median")
        .collect()
    )


def _compute_means(
    training: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    return dict(
        aggregate_per_column(
            training, columns, lambda name: {"mean": f"avg({finite_or_null(name)})"}
        ).collect()
    )


FILL_STRATEGIES = {
    "median": lower_medians,
    "sketched_median": _compute_approx_medians,
    "mean": _compute_means,
}

# Each function takes a mapping of category to training row count, ordered by descending count, then by category.
CATEGORY_ORDERS = {
    "falling_frequency": list,
    "rising_frequency": lambda counts: sorted(counts, key=counts.get),
    "ascending_text": sorted,
    "descending_text": lambda counts: sorted(counts, reverse=True),
}


@dataclass(frozen=True)
class Recipe:
    """Feature preprocessing options, saved with the model and reused when it is retrained.

    The exact median makes training reproducible; the approximate median saves scans but varies slightly.
    Features with sample variance at or below `min_variance` are dropped. This check runs before scaling,
    so units matter. `drop_last` drops each categorical column's last indicator in `category_order`.
    A category unseen in training sets no indicator, or fails scoring if `refuse_unseen` is set.
    """

    fill: str = "median"
    min_variance: float = 0.01
    unit_deviation: bool = True
    centre: bool = False
    category_order: str = "falling_frequency"
    drop_last: bool = False
    refuse_unseen: bool = False

    def __post_init__(self):
        for value, choices in (
            (self.fill, FILL_STRATEGIES),
            (self.category_order, CATEGORY_ORDERS),
        ):
            if value not in choices:
                raise ValueError(
                    f"unknown setting {value!r}; expected one of {', '.join(choices)}"
                )


@dataclass(frozen=True)
class InputRoles:
    """Input columns by role: measurements are imputed, counts are zero-filled, and categories are one-hot encoded."""

    measurements: Sequence[str] = ()
    counts: Sequence[str] = ()
    categories: Sequence[str] = ()

    @classmethod
    def from_schema(cls, schema: StructType, exclude: Collection[str]) -> "InputRoles":
        """Infer roles from the schema, so that new training columns become features automatically."""
        fields = [field for field in schema if field.name not in exclude]
        numeric_cols = [
            field.name
            for field in fields
            if isinstance(field.dataType, NumericType | BooleanType)
        ]
        return cls(
            measurements=[
                name for name in numeric_cols if not name.startswith("count_")
            ],
            counts=[name for name in numeric_cols if name.startswith("count_")],
            categories=[
                field.name for field in fields if isinstance(field.dataType, StringType)
            ],
        )


def slot_sql(feature: str, fill_value: float | None = 0.0) -> str:
    """Build the SQL for a feature: an imputed numeric column, or the 0/1 indicator `column=value`.

    If `fill_value` is None, a missing numeric value fails the job instead of reaching the model.
    """
    column, is_indicator, value = feature.partition("=")
    if is_indicator:
        return f"double({quoted(column)} <=> {text_literal(value)})"
    if fill_value is None:
        return f"coalesce({finite_or_null(column)}, raise_error({text_literal(f'{column} is missing and has no fill value')}))"
    return fill_non_finite(column, fill_value)


def _known_category_slots(column: str, values: Sequence[str]) -> dict[str, str]:
    return {f"{column}={value}": slot_sql(f"{column}={value}") for value in values}


def one_hot_slots(column: str, values: Sequence[str]) -> dict[str, str]:
    """Map a column's indicator names to SQL: one per known value, then one for unknown values."""
    known_slots = _known_category_slots(column, values)
    return known_slots | {
        f"{column}={UNKNOWN_CATEGORY}": f"({' - '.join(['1D', *known_slots.values()])})"
    }


def assemble_feature_array(slots: dict[str, str]) -> Column:
    return F.expr(f"array({', '.join(slots.values())})")


def category_index(
    df: DataFrame, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Index each column's values from 0 by descending training frequency, breaking ties lexicographically.

    Values unseen in training share the next index. The result has `column_name`, `category`,
    `category_index`, `train_rows` and `all_rows`.
    """
    counts = (
        df.select(is_training.alias("_training"), *columns)
        .unpivot("_training", list(columns), "column_name", "category")
        .filter("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(
            F.count_if("_training").alias("train_rows"), F.count("*").alias("all_rows")
        )
    )
    by_frequency = Window.partitionBy("column_name").orderBy(
        F.desc("train_rows"), "category"
    )
    index = F.expr("count_if(train_rows > 0)").over(
        by_frequency.rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts.select(
        "column_name",
        "category",
        index.alias("category_index"),
        "train_rows",
        "all_rows",
    )


def fit_categories(
    training: DataFrame, columns: Sequence[str], order: str = Recipe.category_order
) -> Categories:
    """Return each column's categories in index order.

    Fails if there are thousands of categories, since such high cardinality indicates an identifier column.
    """
    if not columns:
        return {}
    index_rows = collect_bounded(
        category_index(training, columns, F.lit(True)), "categories"
    )
    index_rows.sort(key=lambda row: row.category_index)
    counts_by_column = {
        name: {
            row.category: row.train_rows
            for row in index_rows
            if row.column_name == name
        }
        for name in columns
    }
    return {
        name: CATEGORY_ORDERS[order](counts)
        for name, counts in counts_by_column.items()
    }


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing state: a fill value per numeric column and the known values per categorical column."""

    fills: dict[str, float | None]
    categories: Categories
    drop_last: bool = False

    @classmethod
    def learn(
        cls, training: DataFrame, roles: InputRoles, config: Recipe = Recipe()
    ) -> "Encoding":
        fills, categories = run_concurrently(
            training.sparkSession,
            lambda: (
                FILL_STRATEGIES[config.fill](training, roles.measurements)
                if roles.measurements
                else {}
            ),
            lambda: fit_categories(training, roles.categories, config.category_order),
        )
        ordered_fills = {name: fills.get(name) for name in roles.measurements}
        return cls(
            ordered_fills | dict.fromkeys(roles.counts, 0.0),
            categories,
            config.drop_last,
        )

    @property
    def slots(self) -> dict[str, str]:
        """SQL expressions by feature name, in feature vector order: measurements, counts, indicators."""
        slots = {
            name: slot_sql(name, fill_value) for name, fill_value in self.fills.items()
        }
        for column, values in self.categories.items():
            slots |= (
                _known_category_slots(column, values[:-1])
                if self.drop_last
                else one_hot_slots(column, values)
            )
        return slots


class Moments(NamedTuple):
    mean: float = 0.0
    variance: float = 0.0


def compute_slot_moments(
    training: DataFrame, slots: dict[str, str]
) -> dict[str, Moments]:
    """Compute each feature's mean and sample variance.

    The variance is exactly 0 for a constant feature or when there are fewer than two rows.
    """
    # Compute features in a projection to use codegen; Summarizer would interpret its argument for every row.
    # Expressions that can raise stay inside Summarizer, so the error reaches the caller as a job failure.
    slot_aliases = {
        name: f"_slot{index}"
        for index, name in enumerate(slots)
        if "raise_error(" not in slots[name]
    }
    projected_df = training.selectExpr(
        "*", *(f"{slots[name]} AS {alias}" for name, alias in slot_aliases.items())
    )
    moments = Summarizer.metrics("mean", "variance", "min", "max").summary(
        array_to_vector(assemble_feature_array(slots | slot_aliases))
    )
    # Summarizer fails on empty input; grouping by a constant returns no rows instead.
    summary = (
        projected_df.groupBy(F.lit(True))
        .agg(moments.alias("moments"))
        .select("moments.*")
        .first()
    )
    if summary is None:
        return dict.fromkeys(slots, Moments())
    return {
        name: Moments(float(mean), 0.0 if min_value == max_value else float(variance))
        for name, mean, variance, min_value, max_value in zip(slots, *summary)
    }


def class_weight(total_count: Column, class_count: Column) -> Column:
    """Return the row weight that gives each of two classes half the total weight, or 1 for an empty class."""
    return F.coalesce(F.try_divide(total_count, 2 * class_count), F.lit(1.0))


@dataclass(frozen=True)
class ClassCounts:
    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str) -> "ClassCounts":
        total, positives = df.agg(
            F.count("*"), F.count_if(F.col(label_col) == 1)
        ).first()
        return cls(positives, total - positives)

    @property
    def total(self) -> int:
        return self.positives + self.negatives

    def weight(self, label_col: str) -> Column:
        class_count = F.when(F.col(label_col) == 1, float(self.positives)).otherwise(
            float(self.negatives)
        )
        return class_weight(F.lit(self.total), class_count)
