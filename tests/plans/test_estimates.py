"""Check that approximate queries stay within their error bounds of the exact values."""

import pytest
from tests.support.by_hand import finite_values, rank_error
from tests.support.compare import run_sql_definition
from tests.support.results import as_rows, with_query_result


@with_query_result("label_delay_quantiles")
def test_delay_quantiles_are_within_rank_error_bound(result, data_dir):
    delays_by_month = (
        run_sql_definition("verdict_delays", data_dir)
        .to_pandas()
        .set_index("month_start")
        .delays
    )
    monthly_rows = as_rows(result)
    assert len(monthly_rows) == len(delays_by_month)
    for row in monthly_rows:
        delays = delays_by_month[row.month_start]
        assert (row.pair_count, row.over_35_days, row.max_days) == (
            len(delays),
            (delays > 35).sum(),
            delays.max(),
        )
        for quantile, estimate in {
            0.5: row.p50_days,
            0.9: row.p90_days,
            0.99: row.p99_days,
        }.items():
            assert rank_error(delays, estimate, quantile) <= 0.001 * len(delays) + 1


@with_query_result("approx_medians")
def test_approx_medians_are_within_rank_error_bound(result, data_dir):
    train_pdf = (
        run_sql_definition("training_set_splits", data_dir)
        .to_pandas()
        .query("split == 'train'")
    )
    medians = as_rows(result)
    assert len(medians) == 26
    for row in medians:
        values = finite_values(train_pdf[row.feature])
        assert (row.value_count, row.missing_count) == (
            len(values),
            len(train_pdf) - len(values),
        )
        assert rank_error(values, row.approx_median, 0.5) <= 0.001 * len(values) + 1
