"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from linegauge.domain.features import compute_rolling_features
from linegauge.plans.catalog import discover_queries
from linegauge.sources.tables import read_history


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's formatted plan, with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    ["delayed_label_join", "label_coverage", "verdict_match_audit", "pr_curve"],
)
def test_no_nested_loop_joins_python_udfs_or_forced_broadcasts(
    spark, data_dir, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|BroadcastExchange", plan
    )


def test_quality_rules_are_pushed_down_and_unused_columns_are_pruned(
    spark, data_dir, plan_of
):
    plan = plan_of(read_history(spark, data_dir).features)
    assert "GreaterThanOrEqual(temperature_celsius,220.0)" in plan
    assert "spc_xbar" not in plan
    assert plan.count("RLIKE") == 2


def test_training_set_shuffles_use_composite_partition_keys(spark, data_dir, plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)",
        plan_of(read_history(spark, data_dir).training_set),
    )
    assert shuffle_keys
    assert all("," in keys for keys in shuffle_keys)


def test_rolling_features_use_one_shuffle_without_skew(spark, data_dir, plan_of):
    plan = plan_of(
        compute_rolling_features(read_history(spark, data_dir).clean_inspections)
    )
    assert plan.count("hashpartitioning(") == 1


def test_split_bounds_are_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(discover_queries()["generalization_gap"](spark, data_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(timestamp,2023-12-31", plan)
    assert "unit_id" not in plan


def test_featured_inspections_use_timestamp_as_leading_sort_key(
    spark, data_dir, plan_of
):
    df = read_history(spark, data_dir).featured_inspections
    leading_sort_keys = re.findall(r"Arguments: \[(\w+)#\d+L? ASC", plan_of(df))
    assert "timestamp" in leading_sort_keys and "machine_id" not in leading_sort_keys
    assert df.columns[:2] == ["machine_id", "timestamp"]
