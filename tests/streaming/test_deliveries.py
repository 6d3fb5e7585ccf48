from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from linegauge.domain.feeds import LABEL_FEED
from linegauge.streaming.backlog import Backlog
from linegauge.streaming.replay import replay_deliveries, get_raw_table
from tests.support.records import day, raw_rows, verdict


@pytest.fixture
def large_archive(spark, monkeypatch):
    """Return enough verdicts to fill six replay chunks."""
    monkeypatch.setattr("linegauge.streaming.replay.ROWS_PER_CORE", 5)
    row_count = 30 * spark.sparkContext.defaultParallelism
    return raw_rows(
        spark, LABEL_FEED, [verdict(str(n), day(n)) for n in range(row_count)]
    )


def test_large_archive_is_written_once_and_replayed_in_order(
    spark, folder, large_archive
):
    table = get_raw_table(spark, folder, LABEL_FEED)
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        first_count, total_count = (
            table.read().count()
            for _ in replay_deliveries({LABEL_FEED: large_archive}, folder)
        )
    assert write_spy.call_count == 1
    assert 0 < first_count < total_count
    assert sorted(table.read().collect()) == sorted(large_archive.collect())
    file_times = sorted(
        (file.written, file.first_arrival) for file in Backlog.of(table.read(), 0).files
    )
    assert len(file_times) == 6
    assert file_times == sorted(file_times, key=lambda times: times[1])


def test_stateless_replay_of_large_archive_avoids_shuffle(spark, folder, large_archive):
    table = get_raw_table(spark, folder, LABEL_FEED)
    with patch.object(
        DataFrameWriter,
        "partitionBy",
        side_effect=AssertionError("the archive was staged"),
    ):
        first_count, total_count = (
            table.read().count()
            for _ in replay_deliveries(
                {LABEL_FEED: large_archive}, folder, stateful=False
            )
        )
    assert 0 < first_count < total_count
    assert sorted(table.read().collect()) == sorted(large_archive.collect())
