import random
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import pairwise
from unittest.mock import patch

import pytest

from linegauge.domain.events import join_labels, labelled
from linegauge.domain.feeds import INGESTION_TIMESTAMP, INSPECTION_FEED, LABEL_FEED
from linegauge.streaming.label_join import LabelJoin
from linegauge.streaming.replay import get_raw_table
from tests.support.compare import assert_same_rows
from tests.support.records import day, inspection, raw_rows, verdict

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
with_both_state_stores = pytest.mark.parametrize(
    "join", ["HDFSBacked", "RocksDB"], indirect=True
)


@pytest.fixture
def join(request, spark, folder):
    provider = getattr(request, "param", "HDFSBacked")
    spark.conf.set(
        STATE_STORE_CONF,
        f"org.apache.spark.sql.execution.streaming.state.{provider}StateStoreProvider",
    )
    yield LabelJoin(
        get_raw_table(spark, folder, INSPECTION_FEED),
        get_raw_table(spark, folder, LABEL_FEED),
        folder,
        crowd_rows=20,
    )
    spark.conf.unset(STATE_STORE_CONF)


@pytest.fixture
def two_partitions(spark):
    """Use two shuffle partitions to speed up tests, since every state partition commits in every micro-batch."""
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", 8)


def append_inputs(
    join: LabelJoin, inspections: list[dict], verdicts: list[dict]
) -> None:
    join.inspections.append(raw_rows(join.spark, INSPECTION_FEED, inspections))
    join.verdicts.append(raw_rows(join.spark, LABEL_FEED, verdicts))


def collect_emitted_events(join: LabelJoin) -> Counter:
    return Counter(
        map(tuple, join.events.read().select("unit_id", "is_defective").collect())
    )


def collect_state_rows(join: LabelJoin, side: str = "left") -> list:
    state_df = (
        join.spark.read.format("statestore")
        .option("joinSide", side)
        .load(join.events.checkpoint)
    )
    return state_df.select("value.unit_id", "partition_id").collect()


def expired(join: LabelJoin) -> list[str]:
    return sorted(row.unit_id for row in join.expired.read_appended().collect())


@with_both_state_stores
def test_emits_matches_immediately_and_unmatched_rows_after_expiry(
    join, two_partitions
):
    append_inputs(
        join,
        [inspection("judged", day(0)), *[inspection("lost", day(0))] * 2],
        [verdict("judged", day(3), 1)],
    )
    append_inputs(join, [inspection("recent", day(70))], [verdict("other", day(70))])
    join.pause()
    assert (collect_emitted_events(join), expired(join)) == ({("judged", 1): 1}, [])

    append_inputs(join, [inspection("newer", day(70, microseconds=500))], [])
    join.pause()
    assert expired(join) == ["lost", "lost"]

    append_inputs(join, [inspection("newest", day(71))], [verdict("other", day(71))])
    join.pause()
    assert (collect_emitted_events(join), expired(join)) == (
        {("judged", 1): 1, ("lost", None): 2},
        ["lost", "lost"],
    )
    assert sorted(row.unit_id for row in collect_state_rows(join)) == [
        "newer",
        "newest",
        "recent",
    ]

    append_inputs(join, [], [verdict("recent", day(80))])
    join.finish()
    flushed_events = {("recent", 0): 1, ("newer", None): 1, ("newest", None): 1}
    assert (
        collect_emitted_events(join)
        == {("judged", 1): 1, ("lost", None): 2} | flushed_events
    )
    assert collect_state_rows(join) == []

    append_inputs(join, [inspection("after the end", day(90))], [])
    for _ in range(2):
        with pytest.raises(RuntimeError, match="after the streams had ended"):
            join.run()


def test_clock_skew_does_not_drop_on_time_rows_after_pause(join, two_partitions):
    append_inputs(
        join,
        [inspection("fast clock", day(500), arrived=day(100))],
        [verdict("other", day(100))],
    )
    join.pause()
    append_inputs(
        join,
        [inspection("on time", day(91), arrived=day(101))],
        [verdict("on time", day(101), 1)],
    )
    join.run()
    assert collect_emitted_events(join) == {("on time", 1): 1}


def test_state_size_stays_bounded_as_backlog_grows(spark, folder, two_partitions):
    def measure_peak_state_rows(quarters: list[int]) -> int:
        run_dir = f"{folder}/{len(quarters)}"
        join = LabelJoin(
            get_raw_table(spark, run_dir, INSPECTION_FEED),
            get_raw_table(spark, run_dir, LABEL_FEED),
            run_dir,
        )
        for quarter in quarters:
            days = range(90 * quarter, 90 * quarter + 90)
            for feed, make_record, delay in (
                (INSPECTION_FEED, inspection, 0),
                (LABEL_FEED, verdict, 3),
            ):
                records = [make_record(f"u{n - delay}", day(n)) for n in days]
                get_raw_table(spark, run_dir, feed).append(
                    raw_rows(spark, feed, records).coalesce(1)
                )
        peak_state_rows = replace(join, batch_bytes=1).finish()
        events_df = join.events.read()
        assert (
            events_df.count() == labelled(events_df).count() + 3 == 90 * len(quarters)
        )
        return peak_state_rows

    # The shorter backlog's files are out of arrival order, which may increase state size but must not drop rows.
    # Tripling the input needs the same amount of state, except for verdicts that fall into two time buckets.
    assert measure_peak_state_rows(list(range(9))) < 1.1 * measure_peak_state_rows(
        [0, 2, 1]
    )


def test_new_hot_verdict_key_is_spread_across_partitions_immediately_despite_crash(
    join,
):
    append_inputs(
        join,
        [inspection("hot", day(n)) for n in (0, 40, 60)],
        [verdict("other", day(60))],
    )
    join.run()
    append_inputs(join, [], [verdict("hot", day(61, seconds=n)) for n in range(60)])
    with patch.object(LabelJoin, "_record", side_effect=OSError), pytest.raises(
        OSError
    ):
        join.run()
    join.run()
    assert (
        len(
            {
                row.partition_id
                for row in collect_state_rows(join, "right")
                if row.unit_id == "hot"
            }
        )
        > 3
    )
    assert collect_emitted_events(join) == {("hot", 0): 120}


@with_both_state_stores
def test_restarted_streams_match_batch_join_with_late_data_clock_skew_and_hot_keys(
    join,
):
    rng = random.Random(8)

    def sample_unit_id(index: int) -> str:
        return rng.choice(
            ["hot", "hot", "NOREAD", f"u{index}", f"u{index}", f"u{index}"]
        )

    def sample_arrival_time(event_time: datetime, limit_days: int) -> datetime:
        return event_time + rng.choice(
            [
                timedelta(0),
                timedelta(days=limit_days),
                timedelta(days=limit_days, microseconds=1),
            ]
        )

    inspections = [
        inspection(sample_unit_id(n), day(n), sample_arrival_time(day(n), 35))
        for n in range(300)
    ]
    verdict_times = [day(n + rng.choice([0, 1, 20, 35, 36])) for n in range(300)]
    verdicts = [
        verdict(sample_unit_id(n), time, n % 3, sample_arrival_time(time, 1))
        for n, time in enumerate(verdict_times)
        if n % 2
    ]
    # This unit becomes a hot key in the second run, when a verdict for some of its inspections is already in state.
    inspections += [
        inspection("hot later", day(n), arrived=day(110))
        for n in (90, 105)
        for _ in range(40)
    ]
    verdicts += [verdict("hot later", day(99), 1), verdict("hot later", day(120), 0)]
    # This unit becomes a hot key on the verdict side while one of its inspections is in state.
    # Its later inspections match some of the verdicts or none.
    inspections += [
        inspection("retested", day(n))
        for n in (95, 125, 126, 160, 160.5, 161, 200, 290)
    ]
    verdicts += [
        verdict("retested", day(n + k / 40), k % 2)
        for n in (129.5, 160, 320)
        for k in range(40)
    ]
    inspections.append(inspection("fast clock", datetime(9999, 12, 30), arrived=day(1)))
    verdicts += [
        verdict("fast clock", datetime(9999, 12, 31), arrived=day(n)) for n in (2, 290)
    ]

    for start, end in pairwise([day(0), day(100), day(200), day(999)]):
        append_inputs(
            join,
            *(
                [row for row in rows if start <= row[INGESTION_TIMESTAMP] < end]
                for rows in (inspections, verdicts)
            ),
        )
        join.run()
    assert (
        len(
            {
                row.partition_id
                for row in collect_state_rows(join)
                if row.unit_id == "hot"
            }
        )
        > 3
    )
    assert (
        len(
            {
                row.partition_id
                for row in collect_state_rows(join, "right")
                if row.unit_id == "retested"
            }
        )
        > 3
    )
    join.finish()

    raw_dfs = {
        INSPECTION_FEED: join.inspections.read(),
        LABEL_FEED: join.verdicts.read(),
    }
    assert_same_rows(
        join.events.read(),
        join_labels(*(feed.on_time(df) for feed, df in raw_dfs.items())),
    )
    late_counts = dict(
        join.late_counts.read_appended().groupBy("feed").sum("late_rows").collect()
    )
    assert late_counts == {
        feed.name: feed.clean(df).count() - feed.on_time(df).count()
        for feed, df in raw_dfs.items()
    }


@pytest.mark.parametrize("join", ["RocksDB"], indirect=True)
def test_state_row_counting_can_be_disabled(join, two_partitions):
    append_inputs(join, [inspection("judged", day(0)), inspection("lost", day(0))], [])
    assert replace(join, counts_held=False).run() is None
    append_inputs(join, [], [verdict("judged", day(3), 1)])
    assert join.run() == len(collect_state_rows(join)) + len(
        collect_state_rows(join, "right")
    )
    assert collect_emitted_events(join) == {("judged", 1): 1}
