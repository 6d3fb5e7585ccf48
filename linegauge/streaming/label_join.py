"""Stream-stream left outer join of inspections to subsequent lab verdicts.

Matches are emitted immediately. An unmatched inspection is emitted unlabelled, and evicted from
state, once the watermark rules out a future match.

Lateness depends only on a row's own arrival time, never on the other rows in its batch. Late rows are
counted and filtered out before the join, and the watermarks are set so that they drop no other rows.
The result is therefore independent of batch and run boundaries, provided that each run's rows arrived
after those of the previous run. A backlog is processed in size-limited batches, and state also stays
bounded to the extent that the backlog's files were written in arrival order.
"""

import math
import uuid
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from linegauge.domain.events import EVENT_SCHEMA, MAX_LABEL_DELAY, labelled
from linegauge.domain.feeds import (
    INGESTION_TIMESTAMP,
    FEEDS,
    INSPECTION_FEED,
    LABEL,
    LABEL_FEED,
    Feed,
)
from linegauge.functions.times import to_micros, to_millis
from linegauge.operators.interval_join import event_bucket, candidate_event_buckets
from linegauge.operators.skew import (
    SKEW_THRESHOLD_ROWS,
    NUM_SALTS,
    find_skewed_buckets_from_counts,
    hash_bucket,
)
from linegauge.session import run_concurrently
from linegauge.sources.records import NumberedRecordStore
from linegauge.sources.scratch import materialize
from linegauge.sources.small import create_small_df
from linegauge.sources.versioned import VersionedTable
from linegauge.streaming.backlog import Backlog
from linegauge.streaming.hot_units import (
    MIN_TIME_MICROS,
    HotKeySalting,
    make_salted_replicas,
    drop_salting_artifacts,
    with_salt_index,
)
from linegauge.streaming.runtime import (
    AppendTable,
    run_available_now,
    default_batch_bytes,
    stateful_defaults,
    summary_sink,
)

# Epoch microseconds; later than any timestamp with a four-digit year plus any join window.
_MAX_TIME_MICROS = 26 * 10**16
_PROGRESS_MARKER_SCHEMA = StructType(
    [StructField("feed", StringType()), StructField("reached", TimestampType())]
)
_RESENT_SCHEMA = StructType(
    [*INSPECTION_FEED.typed_schema, StructField("_run_id", StringType())]
)
_HEARTBEAT_SALT = -1


@dataclass(frozen=True)
class _RunRecord:
    """Metadata persisted before and after each run. An unfinished run resumes with the same hot keys."""

    run_id: str = ""
    hot: HotKeySalting = HotKeySalting()
    examined_until: tuple[int, ...] = (0,) * len(FEEDS)
    finished: bool = True
    has_state: bool = False
    lost_rows: int = 0


@dataclass(frozen=True)
class LabelJoin:
    """Joins two raw tables into an events table under `folder`. Join state persists between runs.

    Each micro-batch reads about `batch_bytes` of the raw tables; the default scales with the cluster's cores.
    If `counts_held` is False, runs return None instead of the state row count, which saves state store lookups.
    """

    inspections: AppendTable
    verdicts: AppendTable
    folder: str
    wait: timedelta = MAX_LABEL_DELAY
    crowd_rows: int = SKEW_THRESHOLD_ROWS
    batch_bytes: int | None = None
    counts_held: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.inspections.spark

    @property
    def events(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/defect_events", EVENT_SCHEMA)

    @property
    def expired(self) -> VersionedTable:
        """Unmatched inspections whose join window has expired, appended by each `pause`."""
        return VersionedTable(self.spark, f"{self.folder}/expired_inspections")

    @property
    def late_counts(self) -> VersionedTable:
        """Counts of valid rows that arrived too late to be joined: `late_rows` per `feed` and `ingestion_date`."""
        return VersionedTable(self.spark, f"{self.folder}/late_rows")

    def run(self) -> int | None:
        """Join the rows that arrived since the last run and return the peak state row count across batches."""
        return self._run(ends_feeds=False)

    def finish(self) -> int | None:
        """Run the join and flush all pending inspections from state. No new rows may arrive afterwards."""
        return self._run(ends_feeds=True)

    def pause(self) -> None:
        """Run the join, then append each newly expired unmatched inspection to `expired` exactly once.

        An inspection is expired if its join window ends before the horizon: the minimum, across both feeds,
        of the maximum event time minus the allowed lateness. The join's own watermark is not advanced to
        the horizon, so clock skew cannot cause future rows to be dropped.
        """
        self.run()
        previous = self.expired.properties() if self.expired.versions() else {}
        max_times = run_concurrently(
            self.spark,
            *(partial(self._reached, feed, previous.get(feed.name)) for feed in FEEDS),
        )
        horizon = min(
            times["event"] - to_micros(feed.lateness)
            for feed, times in zip(FEEDS, max_times)
        )
        until = horizon - to_micros(self.wait)

        since = F.timestamp_micros(
            F.lit(previous.get("settled_until", MIN_TIME_MICROS))
        )
        in_range = (F.col("timestamp") >= since) & (
            F.col("timestamp") < F.timestamp_micros(F.lit(until))
        )
        expired_df = self._unmatched().filter(in_range)
        if previous:
            expired_df = expired_df.exceptAll(
                self.expired.read_appended().filter(in_range)
            )
        # All expired inspections before this time are now recorded, and no more can arrive on time.
        settled_until = min(
            until, max_times[0]["arrival"] - to_micros(INSPECTION_FEED.lateness)
        )
        progress = {feed.name: times for feed, times in zip(FEEDS, max_times)} | {
            "settled_until": settled_until
        }
        self.expired.write(expired_df, describe=lambda written_df: progress)

    def _run(self, ends_feeds: bool) -> int | None:
        run = self._last_run()
        self._require_complete(run)
        scan_tasks = (
            partial(Backlog.of, self._raw(feed).read(), since)
            for feed, since in zip(FEEDS, run.examined_until)
        )
        backlogs = dict(zip(FEEDS, run_concurrently(self.spark, *scan_tasks)))
        if run.finished:
            new_run = replace(run, run_id=uuid.uuid4().hex, finished=False)
            run = self._record(self._with_new_hot_units(new_run, backlogs))

        backlog_bytes = sum(backlog.size for backlog in backlogs.values())
        num_batches = math.ceil(
            backlog_bytes / (self.batch_bytes or default_batch_bytes(self.spark))
        )
        state_metrics = []
        if num_batches > 1:
            # Rate-limit both feeds so they finish together, since the slower one holds back the watermark.
            throttled_sources = {
                feed: (
                    self._raw(feed).stream(math.ceil(backlog.size / num_batches)),
                    backlog.settled_arrival(),
                )
                for feed, backlog in backlogs.items()
            }
            state_metrics += self._catch_up(run, throttled_sources)
            self._mark(
                {feed: backlog.last_arrival for feed, backlog in backlogs.items()}
            )
        if ends_feeds:
            self._mark(dict.fromkeys(FEEDS, _MAX_TIME_MICROS))
        state_metrics += self._catch_up(
            run,
            {feed: (self._raw(feed).stream(), INGESTION_TIMESTAMP) for feed in FEEDS},
        )

        last_write_times = (
            backlog.files[-1].written if backlog.files else 0
            for backlog in backlogs.values()
        )
        finished_run = replace(
            run,
            examined_until=tuple(last_write_times),
            finished=True,
            has_state=run.has_state or backlog_bytes > 0,
            lost_rows=sum(
                metrics.numRowsDroppedByWatermark for metrics in state_metrics
            ),
        )
        self._require_complete(self._record(finished_run))
        return (
            max((metrics.numRowsTotal for metrics in state_metrics), default=0)
            if self.counts_held
            else None
        )

    @property
    def _runs(self) -> NumberedRecordStore:
        return NumberedRecordStore(self.spark, f"{self.folder}/join_runs")

    def _last_run(self) -> _RunRecord:
        if not self._runs.numbers():
            return _RunRecord()
        record = self._runs.read(self._runs.latest())
        return _RunRecord(**record | {"hot": HotKeySalting(**record["hot"])})

    def _record(self, run: _RunRecord) -> _RunRecord:
        self._runs.write(self._runs.next_number(), asdict(run))
        return run

    def _require_complete(self, run: _RunRecord) -> None:
        if run.lost_rows:
            raise RuntimeError(
                f"{run.lost_rows} rows came out of arrival order or after the streams had ended; "
                f"rebuild {self.folder} from the raw tables"
            )

    @property
    def _marks(self) -> AppendTable:
        """Per-feed progress markers, which advance a watermark without new input rows."""
        return AppendTable(
            self.spark, f"{self.folder}/progress_marks", _PROGRESS_MARKER_SCHEMA
        )

    def _mark(self, progress: dict[Feed, int | None]) -> None:
        markers = create_small_df(
            self.spark,
            [(feed.name, micros) for feed, micros in progress.items()],
            "feed STRING, at BIGINT",
        )
        self._marks.append(
            markers.dropna().withColumn("reached", F.timestamp_micros("at")).coalesce(1)
        )

    @property
    def _resent(self) -> AppendTable:
        """Buffered inspections that re-enter the join as replicas because their unit's verdicts became skewed."""
        return AppendTable(
            self.spark, f"{self.folder}/resent_inspections", _RESENT_SCHEMA
        )

    def _raw(self, feed: Feed) -> AppendTable:
        return {INSPECTION_FEED: self.inspections, LABEL_FEED: self.verdicts}[feed]

    def _held(self, feed: Feed) -> DataFrame:
        """Read a feed's rows from the join state, excluding inspection replicas and salted hot verdicts."""
        side = {INSPECTION_FEED: "left", LABEL_FEED: "right"}[feed]
        state_df = (
            self.spark.read.format("statestore")
            .option("joinSide", side)
            .load(self.events.checkpoint)
        )
        return state_df.select("value.*").filter(f"_salt < {NUM_SALTS}")

    def _with_new_hot_units(
        self, run: _RunRecord, backlogs: dict[Feed, Backlog]
    ) -> _RunRecord:
        skewed = {
            feed: set(
                find_skewed_buckets_from_counts(backlog.slot_rows, self.crowd_rows)
            )
            for feed, backlog in backlogs.items()
        }
        inspection_buckets = sorted(
            skewed[INSPECTION_FEED] - set(dict(run.hot.inspections))
        )
        verdict_buckets = sorted(skewed[LABEL_FEED] - set(run.hot.verdicts))
        max_verdict_times = {}
        if inspection_buckets and run.has_state:
            max_time = F.max(F.unix_micros(LABEL_FEED.event_time))
            max_verdict_times = dict(
                self._held(LABEL_FEED)
                .groupBy(hash_bucket("unit_id"))
                .agg(max_time)
                .collect()
            )
        if verdict_buckets and run.has_state:
            # Resent rows are used only under a persisted run ID, so a crash here cannot duplicate them.
            buffered_df = self._held(INSPECTION_FEED).filter(
                hash_bucket("unit_id").isin(verdict_buckets)
            )
            self._resent.append(buffered_df.withColumn("_run_id", F.lit(run.run_id)))
        salting_starts = (
            (bucket, max_verdict_times.get(bucket, MIN_TIME_MICROS))
            for bucket in inspection_buckets
        )
        return replace(
            run,
            hot=HotKeySalting(
                (*run.hot.inspections, *salting_starts),
                (*run.hot.verdicts, *verdict_buckets),
            ),
        )

    def _catch_up(
        self, run: _RunRecord, sources: dict[Feed, tuple[DataFrame, str]]
    ) -> list:
        """Run the join over the available input and return each batch's state operator metrics.

        `sources` maps each feed to its raw stream and a SQL expression for its arrival time.
        """
        # Rows and heartbeats must share one stream with its file metadata, or the checkpoint's sources would vary.
        raw = {
            feed: with_salt_index(df).withColumn("_reached", F.expr(arrival_sql))
            for feed, (df, arrival_sql) in sources.items()
        }
        on_time = {feed: feed.on_time(raw[feed].drop("_reached")) for feed in FEEDS}
        replicas = make_salted_replicas(
            self._resent.stream().filter(F.col("_run_id") == run.run_id).drop("_run_id")
        )
        salted = {
            INSPECTION_FEED: run.hot.salt_inspections(on_time[INSPECTION_FEED])
            .unionByName(replicas)
            .withColumn("_bucket", event_bucket(INSPECTION_FEED.event_time, self.wait)),
            LABEL_FEED: run.hot.salt_verdicts(
                on_time[LABEL_FEED], self.wait
            ).withColumn(
                "_bucket",
                F.explode(candidate_event_buckets(LABEL_FEED.event_time, self.wait)),
            ),
        }
        inspections, verdicts = (
            self._with_watermarks(feed, salted[feed], raw[feed]) for feed in FEEDS
        )
        # The `_clock` range is implied by the exact time condition, but Spark needs it to evict state.
        join_condition = f"""i.unit_id = v.unit_id AND i._salt = v._salt AND i._bucket = v._bucket
            AND v._clock >= i._clock AND v._clock <= i._clock + INTERVAL {to_millis(self.wait)} MILLISECONDS
            AND unix_micros(v.label_available_date) - unix_micros(i.timestamp) BETWEEN 1 AND {to_micros(self.wait)}"""
        joined_df = inspections.alias("i").join(
            verdicts.alias("v"), F.expr(join_condition), "left"
        )
        events = drop_salting_artifacts(
            joined_df.select("i.*", "v.is_defective", "v.label_available_date")
        )

        late = late_rows(self.inspections.stream(), self.verdicts.stream())
        with stateful_defaults(self.spark, self.counts_held):
            join_query, _ = run_available_now(
                self.events.sink(events),
                summary_sink(late, self.late_counts, count_late_rows),
            )
        return [
            metrics
            for progress in join_query.recentProgress
            for metrics in progress.stateOperators
        ]

    def _with_watermarks(
        self, feed: Feed, salted_df: DataFrame, raw_df: DataFrame
    ) -> DataFrame:
        """Apply event-time and arrival-time watermarks to a feed's salted rows.

        Spark uses the minimum of a query's watermarks, so the arrival-time watermark prevents a
        machine with a fast clock from expiring rows prematurely.
        """
        markers = _make_heartbeats(
            feed, self._marks.stream().filter(F.col("feed") == feed.name), "reached"
        )
        df = salted_df.unionByName(markers, allowMissingColumns=True)
        delay_millis = to_millis(feed.lateness)
        arrivals = self._with_clock(
            feed,
            _make_heartbeats(feed, raw_df, "_reached").union(markers),
            delay_millis + 1,
        )
        return self._with_clock(feed, df, delay_millis).unionByName(
            arrivals, allowMissingColumns=True
        )

    def _with_clock(self, feed: Feed, df: DataFrame, delay_millis: int) -> DataFrame:
        """Add a watermark on `_clock`, the event time at Spark's millisecond precision, and drop heartbeats.

        Inspection replicas and salted hot verdicts are shifted forward by more than the join window,
        so a resent inspection is never late.
        """
        offset_sql = f"if(_salt >= {NUM_SALTS}, {to_millis(self.wait) + 2}, 0)"
        clock_df = df.withColumn(
            "_clock",
            F.expr(f"timestamp_millis(unix_millis({feed.event_time}) + {offset_sql})"),
        )
        # Never true, but referencing `_clock` prevents the filter from being pushed below the watermark.
        pushdown_barrier = f"_clock > timestamp_micros({_MAX_TIME_MICROS})"
        return clock_df.withWatermark("_clock", f"{delay_millis} milliseconds").filter(
            f"_salt != {_HEARTBEAT_SALT} OR {pushdown_barrier}"
        )

    def _reached(self, feed: Feed, previous: dict | None) -> dict:
        """Return the maximum `event` and `arrival` times of on-time rows, reading incrementally from `previous`."""
        previous = previous or {"event": MIN_TIME_MICROS, "arrival": MIN_TIME_MICROS}
        new_df = (
            self._raw(feed)
            .read()
            .filter(
                F.col(INGESTION_TIMESTAMP)
                >= F.timestamp_micros(F.lit(previous["arrival"]))
            )
        )
        time_cols = {"event": feed.event_time, "arrival": INGESTION_TIMESTAMP}
        max_exprs = (
            f"greatest(unix_micros(max({column})), {previous[name]}) AS {name}"
            for name, column in time_cols.items()
        )
        return feed.on_time(new_df).selectExpr(*max_exprs).first().asDict()

    def _unmatched(self) -> DataFrame:
        """Return inspections without a verdict, whether already emitted or still buffered in the join state."""
        events = self.events.read()
        join_keys = ["unit_id", "timestamp"]
        emitted_df = events.filter(F.isnull(LABEL)).select(
            INSPECTION_FEED.typed_schema.names
        )
        if not self._last_run().has_state:
            return emitted_df
        # Materialize: these rows are used twice, and each state scan restores all partitions from the checkpoint.
        buffered_df = materialize(
            self._held(INSPECTION_FEED).select(emitted_df.columns), "held-inspections"
        )
        matched_df = (
            labelled(events)
            .filter(
                F.col("timestamp") >= buffered_df.select(F.min("timestamp")).scalar()
            )
            .select(join_keys)
        )
        return emitted_df.unionByName(
            buffered_df.join(matched_df, join_keys, "left_anti")
        )


def _make_heartbeats(feed: Feed, df: DataFrame, time_col: str) -> DataFrame:
    """Build heartbeat rows, which advance a watermark but are never joined."""
    return df.selectExpr(
        "'' AS unit_id",
        f"{_HEARTBEAT_SALT} AS _salt",
        "0L AS _bucket",
        f"{time_col} AS {feed.event_time}",
    )


def late_rows(inspections: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the `feed` and `ingestion_date` of each valid raw row that arrived too late to be joined."""
    late = [
        feed.clean(raw_df)
        .filter(feed.is_late())
        .selectExpr(
            f"'{feed.name}' AS feed", f"date({INGESTION_TIMESTAMP}) AS ingestion_date"
        )
        for feed, raw_df in ((INSPECTION_FEED, inspections), (LABEL_FEED, verdicts))
    ]
    return reduce(DataFrame.union, late)


def count_late_rows(late: DataFrame) -> DataFrame:
    return late.groupBy("feed", "ingestion_date").agg(F.count("*").alias("late_rows"))
