import random
from collections import Counter
from datetime import timedelta

import pytest
from linegauge.operators.interval_join import left_interval_join
from linegauge.sources.small import create_small_df
from tests.support.records import day

WAIT = timedelta(days=35)
with_and_without_hot_keys = pytest.mark.parametrize(
    "crowd_rows", [10_000, 0], ids=["plain", "hot"]
)


def run_interval_join(spark, events, follow_ups, skew_threshold_rows) -> Counter:
    joined_df = left_interval_join(
        create_small_df(spark, events, "key STRING, start TIMESTAMP"),
        create_small_df(spark, follow_ups, "key STRING, end TIMESTAMP"),
        key="key",
        event_time="start",
        follower_time="end",
        within=WAIT,
        crowd_rows=skew_threshold_rows,
    )
    return Counter(map(tuple, joined_df.collect()))


@with_and_without_hot_keys
def test_interval_excludes_start_and_includes_end(spark, crowd_rows):
    in_range = {"just after": day(0, microseconds=1), "last instant": day(35)}
    out_of_range = {
        "before": day(-1),
        "same instant": day(0),
        "just over": day(35, microseconds=1),
    }
    events = [
        (key, day(0)) for key in [*in_range, *out_of_range, "never", "twice", None]
    ]
    follow_ups = [
        *in_range.items(),
        *out_of_range.items(),
        *[("twice", day(3))] * 2,
        ("orphan", day(1)),
        (None, day(1)),
    ]
    expected = [
        (key, start, in_range.get(key)) for key, start in events if key != "twice"
    ]
    assert run_interval_join(spark, events, follow_ups, crowd_rows) == Counter(
        expected + [("twice", day(0), day(3))] * 2
    )


@with_and_without_hot_keys
def test_interval_join_matches_nested_loop_join_across_buckets(spark, crowd_rows):
    rng = random.Random(1)

    def make_random_rows(count: int) -> list[tuple]:
        day_offsets = (0, -20_000)
        return [
            (rng.choice("aab"), day(rng.choice(day_offsets) + 2.5 * rng.randrange(400)))
            for _ in range(count)
        ]

    events = make_random_rows(600)
    follow_ups = make_random_rows(150)
    expected = Counter(
        (key, start, end)
        for key, start in events
        for end in [
            end
            for other_key, end in follow_ups
            if other_key == key and start < end <= start + WAIT
        ]
        or [None]
    )
    assert run_interval_join(spark, events, follow_ups, crowd_rows) == expected
