"""Row-level data quality rules: named SQL predicates used to filter rows and report failures.

A rule fails when its predicate is false or null, so every input row is either valid or invalid.
All non-aggregating functions also support streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.functions.sql_text import quoted, text_literal


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str

    @classmethod
    def present(cls, name: str, column: str) -> "Rule":
        return cls(name, f"{quoted(column)} IS NOT NULL")

    @classmethod
    def between(cls, name: str, column: str, low: float, high: float) -> "Rule":
        """Create an inclusive range check. NaN fails because Spark orders it above every number."""
        return cls(name, f"{quoted(column)} BETWEEN {low} AND {high}")

    @classmethod
    def one_of(
        cls, name: str, column: str, allowed_values: Sequence[str | int]
    ) -> "Rule":
        values_sql = ", ".join(
            text_literal(v) if isinstance(v, str) else str(v) for v in allowed_values
        )
        return cls(name, f"{quoted(column)} IN ({values_sql})")

    @classmethod
    def like(cls, name: str, column: str, pattern: str) -> "Rule":
        return cls(name, f"{quoted(column)} LIKE {text_literal(pattern)}")

    @property
    def failure(self) -> str:
        """A SQL condition that is true if the row violates the rule. It never evaluates to null."""
        return f"({self.predicate}) IS NOT TRUE"


def _combine_rules(rules: Sequence[Rule]) -> Rule:
    return Rule("all", " AND ".join(f"({rule.predicate})" for rule in rules) or "true")


def fails_any_rule(rules: Sequence[Rule]) -> Column:
    """Return a non-null quarantine flag that is true if the row fails at least one rule."""
    return F.expr(_combine_rules(rules).failure)


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule. Simple predicates are pushed down to the scan."""
    return df.filter(_combine_rules(rules).predicate)


def filter_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail at least one rule, unchanged."""
    return df.filter(fails_any_rule(rules))


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return a sorted array of the names of the rules that a row fails."""
    name_exprs = [
        f"if({rule.failure}, {text_literal(rule.name)}, NULL)"
        for rule in sorted(rules, key=lambda rule: rule.name)
    ]
    return F.expr(f"array_except(array({', '.join(name_exprs)}), array(string(NULL)))")


def rule_counts(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return `rule_name`, `passed_rows` and `failed_rows` per group and rule.

    All rules are counted in a single aggregation, and only the result is exploded to one row per rule.
    """
    names_sql = ", ".join(text_literal(rule.name) for rule in rules)
    failure_counts_sql = ", ".join(f"count_if({rule.failure})" for rule in rules)
    failures_by_rule = F.expr(
        f"map_from_arrays(array({names_sql}), array({failure_counts_sql}))"
    ).cast("map<string, bigint>")
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("_rows"), failures_by_rule.alias("_failures"))
        .select(*by, "_rows", F.explode("_failures").alias("rule_name", "failed_rows"))
        .select(
            *by,
            "rule_name",
            F.expr("_rows - failed_rows AS passed_rows"),
            "failed_rows",
        )
    )
