from datetime import datetime
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from linegauge.domain.features import compute_rolling_features
from linegauge.domain.feeds import INSPECTION_FEED, LABEL_FEED
from linegauge.domain.serving import ServingTable
from linegauge.operators.changes import get_latest_per_key
from linegauge.sources import files
from linegauge.streaming.machine_state import MachineState
from linegauge.streaming.replay import (
    compute_arrival_boundaries,
    get_raw_table,
    portions,
)
from linegauge.streaming.runtime import run_available_now
from linegauge.streaming.validation import StreamValidator
from linegauge.streaming.watermarks import WatermarkAudit, watermark_report
from tests.support.compare import assert_same_rows
from tests.support.records import day, inspection, raw_rows, verdict


def test_batch_retried_after_writing_counts_is_not_double_counted(spark, folder):
    validator = StreamValidator(
        LABEL_FEED, get_raw_table(spark, folder, LABEL_FEED), folder
    )
    writers = (
        validator.counts_sink(),
        validator.clean_sink(),
        validator.quarantine_sink(),
    )
    df = raw_rows(
        spark,
        LABEL_FEED,
        [verdict("a", day(0)), verdict("a", day(0)), verdict(None, day(0))],
    )
    original_publish = files.publish_text

    def publish_then_crash(*args):
        original_publish(*args)
        raise OSError("crash made up for the test")

    validator.raw.append(df)
    with patch.object(files, "publish_text", publish_then_crash), pytest.raises(
        StreamingQueryException
    ):
        run_available_now(*writers)
    validator.raw.append(df)
    run_available_now(*writers)

    counts = validator.daily_counts().filter("rule_name = 'valid_lbl_unit_id'").first()
    assert (counts.passed_rows, counts.failed_rows) == (4, 2)
    assert (validator.clean.read().count(), validator.quarantine.read().count()) == (
        4,
        2,
    )
    assert not spark.streams.active


def test_machine_state_includes_late_rows_and_recovers_from_crash(spark, folder):
    state = MachineState(get_raw_table(spark, folder, INSPECTION_FEED), folder)

    def append_inspections(*records):
        state.inspections.append(raw_rows(spark, INSPECTION_FEED, list(records)))

    append_inspections(
        inspection("new", day(10)),
        inspection("old", day(2)),
        inspection("idle", day(0), machine_id="MCH_2"),
    )
    state.run()
    append_inspections(
        *(
            inspection("late", time)
            for time in (day(9), day(9), day(9, microseconds=-1), day(9.99))
        )
    )
    with patch.object(ServingTable, "publish", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        state.run()
    state.run()

    serving_df = state.serving.read()
    summary_df = serving_df.select(
        "machine_id", "timestamp", "count_units_24h", "publish_no"
    )
    assert sorted(summary_df.collect()) == [
        ("MCH_1", day(10), 3, 2),
        ("MCH_2", day(0), 0, 1),
    ]
    batch_features_df = compute_rolling_features(
        INSPECTION_FEED.clean(state.inspections.read())
    )
    assert_same_rows(
        serving_df.drop("publish_no"),
        get_latest_per_key(batch_features_df, ["machine_id"], "timestamp"),
    )
    assert state.recent.read().count() == 5
    assert state.serving.publish(batch_features_df) is None


def test_row_exactly_at_watermark_is_dropped(spark, folder):
    watermark = datetime(2020, 12, 30, 0, 0, 0, 1000)
    event_times = {
        2020: [datetime(2020, 12, 31, 0, 0, 0, 1999), datetime(1970, 1, 1)],
        2021: [watermark, watermark, watermark.replace(microsecond=1001)],
        2023: [datetime(2020, 6, 1)],
    }
    records = [
        verdict("u", time, arrived=datetime(year, 12, 31))
        for year in event_times
        for time in event_times[year]
    ]
    report_df = watermark_report(
        LABEL_FEED, raw_rows(spark, LABEL_FEED, records), folder
    )
    expected = [(2020, None, 2, 0), (2021, watermark, 1, 2), (2023, watermark, 0, 1)]
    assert sorted(report_df.drop("feed").collect()) == expected


def test_pre_epoch_watermark_and_counts_persist_across_restart(spark, folder):
    event_times = {
        2020: [datetime(1970, 1, 5)] * 500,
        2021: [datetime(1900, 1, 1), datetime(1969, 12, 2)],
    }
    records = [
        inspection("u", time, arrived=datetime(year, 6, 1))
        for year in event_times
        for time in event_times[year]
    ]
    watermark_report(INSPECTION_FEED, raw_rows(spark, INSPECTION_FEED, records), folder)
    restarted_audit = WatermarkAudit(spark, INSPECTION_FEED, folder)
    restarted_audit.run()
    assert sorted(restarted_audit.report().collect()) == [
        (2020, None, 500, 0),
        (2021, datetime(1969, 12, 1), 1, 1),
    ]


@pytest.mark.parametrize("count", [2, 5], ids=["filtered", "staged"])
def test_replay_chunks_cover_every_row_once_in_arrival_order(spark, count):
    df = raw_rows(
        spark, LABEL_FEED, [verdict("u", day(min(n, 70))) for n in range(100)]
    )
    chunks = portions(df, compute_arrival_boundaries([df], count))
    arrival_times = [
        [row.ingestion_timestamp for row in chunk.collect()] for chunk in chunks
    ]
    assert (len(arrival_times), sum(map(len, arrival_times))) == (count, 100)
    assert all(max(earlier) < min(later) for earlier, later in pairwise(arrival_times))
    assert compute_arrival_boundaries([df.limit(0)], count) == []
