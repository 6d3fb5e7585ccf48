import math

from linegauge.domain.feeds import INSPECTION_FEED, SENSOR_RANGES
from linegauge.operators.rules import (
    Rule,
    failed_rule_names,
    filter_invalid_rows,
    filter_valid_rows,
    rule_counts,
)
from linegauge.sources.small import create_small_df
from tests.support.records import START, inspection, raw_rows


def test_modified_inspections_fail_only_expected_rules(spark):
    cases = [
        ({}, []),
        ({"unit_id": "", "machine_id": "MCHX1", "cycle_time_s": None}, []),
        ({"machine_id": "MCH\n"}, []),
        ({"machine_id": "MCH"}, ["valid_machine_format"]),
        ({"machine_id": "mch_1"}, ["valid_machine_format"]),
        ({"machine_id": None}, ["valid_machine_format", "valid_machine_id"]),
        ({"shift": "night ", "line_id": None}, ["valid_line_id", "valid_shift"]),
        ({"timestamp": "clock not set"}, ["valid_timestamp"]),
    ]
    for rule, column, low, high in SENSOR_RANGES:
        invalid_values = (
            math.nextafter(low, -math.inf),
            math.nextafter(high, math.inf),
            None,
            math.nan,
            math.inf,
        )
        cases += [({column: float(bound)}, []) for bound in (low, high)]
        cases += [({column: value}, [rule]) for value in invalid_values]
    records = [
        inspection("u", START, source_file=str(n)) | overrides
        for n, (overrides, _) in enumerate(cases)
    ]
    raw_df = raw_rows(spark, INSPECTION_FEED, records)

    failed_rules = dict(
        INSPECTION_FEED.typed(raw_df)
        .select("source_file", failed_rule_names(INSPECTION_FEED.rules))
        .collect()
    )
    assert failed_rules == {str(n): rules for n, (_, rules) in enumerate(cases)}
    assert sorted(
        row.source_file for row in INSPECTION_FEED.rejected(raw_df).collect()
    ) == sorted(filter(failed_rules.get, failed_rules))
    assert INSPECTION_FEED.clean(raw_df).count() == sum(
        not rules for rules in failed_rules.values()
    )


def test_null_condition_counts_as_failure_so_no_rows_are_lost(spark):
    df = create_small_df(spark, [[1], [-1], [None]], "x INT")
    rules = [Rule("positive", "x > 0 OR x > 5")]
    assert [row.x for row in filter_valid_rows(df, rules).collect()] == [1]
    assert [row.x for row in filter_invalid_rows(df, rules).collect()] == [-1, None]
    assert rule_counts(df, rules).collect() == [("positive", 1, 2)]


def test_empty_rule_sets_and_empty_tables(spark):
    df = spark.range(3)
    assert filter_valid_rows(df, []).count() == 3
    assert filter_invalid_rows(df, []).count() == rule_counts(df, []).count() == 0
    assert df.select(failed_rule_names([])).first()[0] == []
    assert rule_counts(df.limit(0), [Rule.present("has_id", "id")]).collect() == [
        ("has_id", 0, 0)
    ]
