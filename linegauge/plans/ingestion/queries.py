"""Ingestion of landing files into raw, clean, quarantine and spine tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.domain.features import FEATURE_KEY, FEATURES
from linegauge.domain.feeds import FEEDS, INSPECTION_FEED, LABEL, LABEL_FEED, Feed
from linegauge.domain.history import ingested_between
from linegauge.domain.periods import LAST_INGESTION_DATE, LAST_REFRESH_DATE
from linegauge.domain.training_set import ROW_KEYS
from linegauge.jobs.refresh import Warehouse, refresh
from linegauge.session import run_concurrently
from linegauge.sources.landing import infer_field_types, write_landing_files
from linegauge.sources.scratch import materialize, new_scratch_path
from linegauge.sources.tables import read_history, read_table
from linegauge.streaming.ingest import read_raw_stream
from linegauge.streaming.open_schema import EvolvingSchemaTable
from linegauge.streaming.replay import (
    compute_arrival_boundaries,
    replay_deliveries,
    get_raw_table,
    portions,
)
from linegauge.streaming.runtime import run_available_now
from linegauge.streaming.validation import StreamValidator


def bronze_ingest_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze inspections table after streaming in each JSON landing file exactly once."""
    return _ingest(spark, data_dir, INSPECTION_FEED)


def bronze_ingest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze labels table after streaming in each JSON landing file exactly once."""
    return _ingest(spark, data_dir, LABEL_FEED)


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "ingest")
    bronze_table = Warehouse(spark, scratch_dir).bronze(feed)
    writer = bronze_table.sink(read_raw_stream(spark, f"{scratch_dir}/landing", feed))
    for batch_df in _split_by_landing_time(
        _read_landing_lines(spark, data_dir, feed), at_least=2
    ):
        write_landing_files(batch_df, f"{scratch_dir}/landing/{feed.name}")
        run_available_now(writer)
    return bronze_table.read()


def _read_landing_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines").filter(
        F.col("feed") == feed.name
    )


def _split_by_landing_time(lines_df: DataFrame, at_least: int = 1) -> list[DataFrame]:
    return portions(
        lines_df,
        compute_arrival_boundaries([lines_df], at_least, arrival="landed_at"),
        arrival="landed_at",
    )


def _write_all_landing_files(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "landing")

    def write_feed_files(feed: Feed) -> None:
        for batch_df in _split_by_landing_time(
            _read_landing_lines(spark, data_dir, feed)
        ):
            write_landing_files(batch_df, f"{landing_dir}/{feed.name}")

    run_concurrently(spark, *(partial(write_feed_files, feed) for feed in FEEDS))
    return landing_dir


def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds in two runs with schema inference and return raw table statistics per file and field."""
    scratch_dir = new_scratch_path(spark, "open-ingest")

    def ingest_feed(feed: Feed) -> DataFrame:
        lines_df = _read_landing_lines(spark, data_dir, feed)
        landing_dir = f"{scratch_dir}/landing/{feed.name}"
        table = EvolvingSchemaTable(spark, f"{scratch_dir}/raw_{feed.name}")
        is_before_cutoff = F.col("landed_at") < F.lit(LAST_INGESTION_DATE)
        for batch_filter in (is_before_cutoff, ~is_before_cutoff):
            write_landing_files(lines_df.filter(batch_filter), landing_dir)
            table.ingest(landing_dir)
        return table.field_figures().select(F.lit(feed.name).alias("feed"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(ingest_feed, feed) for feed in FEEDS)),
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each feed's files to detect new fields and mixed types."""
    landing_dir = _write_all_landing_files(spark, data_dir)

    def infer_feed_schema(feed: Feed) -> DataFrame:
        return infer_field_types(spark, f"{landing_dir}/{feed.name}").select(
            F.lit(feed.name).alias("feed"), "*"
        )

    return reduce(DataFrame.union, map(infer_feed_schema, FEEDS))


def silver_validate_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inspection stream and return the union of its clean and quarantine tables."""
    return _validate(spark, data_dir, INSPECTION_FEED)


def silver_validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the label stream and return the union of its clean and quarantine tables."""
    return _validate(spark, data_dir, LABEL_FEED)


def _validate(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "validation")
    raw_by_feed = {feed: read_history(spark, data_dir).raw(feed)}
    validator = StreamValidator(
        feed, get_raw_table(spark, scratch_dir, feed), scratch_dir
    )
    writers = (
        validator.clean_sink(),
        validator.quarantine_sink(),
        validator.counts_sink(),
    )
    for _ in replay_deliveries(raw_by_feed, scratch_dir, stateful=False):
        run_available_now(*writers)
    clean_df = validator.clean.read().withColumn("is_quarantined", F.lit(False))
    return clean_df.union(
        validator.quarantine.read().withColumn("is_quarantined", F.lit(True))
    )


def stream_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spine table incrementally by streaming new rows from the events table."""
    events_df = materialize(read_history(spark, data_dir).events, "events")
    warehouse = Warehouse(spark, new_scratch_path(spark, "spine"))
    for batch_filter in (
        ingested_between(before=LAST_REFRESH_DATE),
        ingested_between(since=LAST_REFRESH_DATE),
    ):
        warehouse.events.append(events_df.filter(batch_filter))
        warehouse.extend_spine()
    return warehouse.spine.read()


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the JSON landing files and return the spine joined to its machine features."""
    warehouse = refresh(
        spark,
        _write_all_landing_files(spark, data_dir),
        new_scratch_path(spark, "refresh"),
        final=True,
    )
    spine_df = warehouse.spine.read().join(
        warehouse.features.read(), list(FEATURE_KEY), "left"
    )
    return spine_df.select(*ROW_KEYS, LABEL, "label_available_date", *FEATURES)


def medallion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and time ranges for all seven tables after stopping a refresh and resuming it on new data."""
    history = read_history(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    output_dir = new_scratch_path(spark, "refresh")
    runs = [
        (history.ingested(before=LAST_REFRESH_DATE), False),
        (history.ingested(since=LAST_REFRESH_DATE), True),
    ]
    for increment, is_last_run in runs:
        for is_last_batch in replay_deliveries(
            {feed: increment.raw(feed) for feed in FEEDS}, landing_dir, runs=1
        ):
            is_final = is_last_run and is_last_batch
            refresh(
                spark,
                landing_dir,
                output_dir,
                landing_format="parquet",
                backlog=not is_last_batch,
                final=is_final,
            )

    warehouse = Warehouse(spark, output_dir)
    tables = {
        "defect_events": warehouse.events.read(),
        "defect_spine": warehouse.spine.read(),
        "machine_features": warehouse.features.read(),
    }
    for feed in FEEDS:
        tables[f"bronze_{feed.name}"] = feed.typed(warehouse.bronze(feed).read())
        tables[f"quarantine_{feed.name}"] = warehouse.validation(feed).quarantine.read()
    return reduce(
        DataFrame.union, (_summarise_table(name, df) for name, df in tables.items())
    )


def _summarise_table(name: str, df: DataFrame) -> DataFrame:
    time_column = (
        INSPECTION_FEED.event_time
        if INSPECTION_FEED.event_time in df.columns
        else LABEL_FEED.event_time
    )
    return df.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        (
            f"count_if({LABEL} = 1) AS defective_rows"
            if LABEL in df.columns
            else "bigint(NULL) AS defective_rows"
        ),
        f"min({time_column}) AS first_time",
        f"max({time_column}) AS last_time",
    )
