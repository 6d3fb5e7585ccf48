"""A fitted logistic regression model that applies preprocessing and scoring as one SQL expression."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linegauge.functions.sql_text import double_literal, quoted, text_literal
from linegauge.models.preparation import Categories, Recipe, slot_sql
from linegauge.sources.small import create_small_df

INTERCEPT = "(intercept)"
TERM_SCHEMA = "feature STRING, fill_value DOUBLE, scale DOUBLE, coefficient DOUBLE"


@dataclass(frozen=True)
class LogisticConfig:
    """Training hyperparameters and the probability threshold above which a unit is flagged as defective."""

    reg_param: float = 0.01
    elastic_net_param: float = 0.0
    max_iter: int = 100
    threshold: float = 0.5


@dataclass(frozen=True, order=True)
class Term:
    """A model feature: either a numeric column or the one-hot indicator `column=value`."""

    feature: str
    fill_value: float
    scale: float
    coefficient: float = 0.0
    centre: float = 0.0

    @property
    def value(self) -> str:
        """SQL expression for the feature after centring and before scaling."""
        feature_sql = slot_sql(self.feature, self.fill_value)
        return (
            f"({feature_sql} - {double_literal(self.centre)})"
            if self.centre
            else feature_sql
        )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model. `categories` maps each categorical column to its training values."""

    terms: tuple[Term, ...]
    intercept: float
    settings: LogisticConfig
    version: int | None = None
    recipe: Recipe = Recipe()
    categories: Categories = field(default_factory=dict)

    def with_threshold(self, threshold: float) -> "LogisticModel":
        return replace(self, settings=replace(self.settings, threshold=threshold))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `model_version`, `prob_defective` and `prediction` to a batch or streaming DataFrame."""
        versioned_df = df.withColumn("model_version", F.lit(self.version).cast("long"))
        scored_df = with_probabilities(versioned_df, {"prob_defective": self})
        return scored_df.selectExpr(
            "*", f"{self.decision('prob_defective')} AS prediction"
        )

    def decision(self, probability_col: str) -> str:
        """Return SQL that evaluates to 1 if the probability is strictly above the threshold, otherwise 0."""
        return f"bigint({probability_col} > {double_literal(self.settings.threshold)})"

    def terms_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, map(vars, self.terms), TERM_SCHEMA)

    def refusals(self) -> list[str]:
        """Return SQL checks that raise on unseen categories and otherwise evaluate to 0, if `refuse_unseen` is set."""
        return [
            f"if({quoted(column)} IN ({', '.join(map(text_literal, values))}), 0D, "
            f"raise_error({text_literal(f'{column} has a value that training never saw')}))"
            for column, values in self.categories.items()
            if self.recipe.refuse_unseen and values
        ]


def with_probabilities(df: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Add a positive-class probability column for each model, named after its key in `models`.

    Features shared between models are computed once, and features with a zero coefficient are skipped.
    Terms are summed in name order, so a reloaded model produces bit-identical results.
    """
    feature_aliases: dict[str, str] = {}
    probability_exprs = []
    for column, model in models.items():
        logit_terms = [double_literal(model.intercept), *model.refusals()]
        for term in sorted(term for term in model.terms if term.coefficient):
            alias = feature_aliases.setdefault(
                term.value, f"_input{len(feature_aliases)}"
            )
            logit_terms.append(
                f"{double_literal(term.coefficient / term.scale)} * {alias}"
            )
        probability_exprs.append(
            f"1D / (1D + exp(-({' + '.join(logit_terms)}))) AS {quoted(column)}"
        )
    features_df = df.selectExpr(
        "*", *(f"{sql} AS {alias}" for sql, alias in feature_aliases.items())
    )
    return features_df.selectExpr(*map(quoted, df.columns), *probability_exprs)


def rank_terms(terms: DataFrame) -> DataFrame:
    """Rank one model's terms by descending absolute coefficient, storing the rank in `place`."""
    by_importance = Window.orderBy(F.abs("coefficient").desc(), "feature")
    return terms.select(
        F.row_number().over(by_importance).cast("long").alias("place"), "*"
    )
