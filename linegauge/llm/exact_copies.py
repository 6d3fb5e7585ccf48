"""Sort-based exact deduplication using only Spark SQL functions.

The corpus is range-partitioned on sampled bounds, each partition is sorted, and adjacent texts are
compared in full. Hashes are only used to distribute rows, never to establish that two texts are equal.

Each range bound is salted with a hash of the id, so a large duplicate group spreads across partitions in
proportion to its size. Only groups that contain a bound can span partitions. Their runs, a few per
partition, are merged with a second full-text comparison.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linegauge.llm.documents import unpack_extra_columns, pack_extra_columns
from linegauge.sources.small import collect_bounded

Normaliser = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

_PREFIX_BYTES = 8
_KEY_DIGITS = 2 * _PREFIX_BYTES + 16
_SAMPLES_PER_RANGE = 40


def unchanged(text: Column) -> Column:
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lower-case the text, collapse whitespace to single spaces and trim both ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    documents: DataFrame,
    *,
    normalise: Normaliser = unchanged,
    keep: KeepPolicy = "smallest",
) -> DataFrame:
    """Group rows by identical normalised text and label each with the row to keep from its group.

    Returns `doc_id`, `keep_id` (the smallest or largest id in the group), `group_size`, `kept` and the
    `text_sha256` of the normalised text. Null text is treated as empty. Exactly one row per group is kept,
    even if entire rows are duplicated; a row with a null id is kept only if the group has no non-null id.
    Texts are never truncated. Empty input returns an empty result. Other columns are ignored.
    """
    labelled = _assign_keep_ids(
        pack_extra_columns(documents.select("doc_id", "text")), normalise, keep
    )
    return labelled.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2("content", 256).alias("text_sha256"),
    )


def drop_exact_copies(
    documents: DataFrame,
    *,
    normalise: Normaliser = unchanged,
    keep: KeepPolicy = "smallest",
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, carrying all columns, regardless of name, through one sort."""
    return unpack_extra_columns(
        _assign_keep_ids(pack_extra_columns(documents), normalise, keep).filter("kept"),
        documents,
    )


def _assign_keep_ids(
    rows: DataFrame, normalise: Normaliser, keep: KeepPolicy
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    content = normalise(F.coalesce("text", F.lit(""))).cast("binary")
    keyed = rows.withColumn("key", _sort_key(content))
    range_bounds = _sample_range_bounds(keyed)
    runs = _number_duplicate_runs(keyed, content, range_bounds, keep)

    boundary_keys = (
        ", ".join(f"'{bound[:_KEY_DIGITS]}'" for bound in range_bounds) or "''"
    )
    run_heads = _number_duplicate_runs(
        keyed.filter(f"key IN ({boundary_keys})"), content, range_bounds, keep
    ).filter("is_head")
    keep_order = F.struct(F.isnull("doc_id"), _id_order(keep), "range")
    # Each range bound adds at most two runs, so this table's size is bounded by the number of partitions.
    merged_runs = (
        run_heads.groupBy("content")
        .agg(
            F.min_by(F.struct("doc_id", "range"), keep_order).alias("winner"),
            F.sum("run_size").alias("whole_size"),
            F.collect_list(F.struct("range", "key", "run")).alias("parts"),
        )
        .select(F.inline("parts"), "winner", "whole_size")
    )
    return runs.join(F.broadcast(merged_runs), ["range", "key", "run"], "left").select(
        *rows.columns,
        "content",
        F.coalesce("winner.doc_id", "head_id").alias("keep_id"),
        F.coalesce("whole_size", "run_size").alias("group_size"),
        F.expr("is_head AND range = coalesce(winner.range, range)").alias("kept"),
    )


def _hex_hash(value: Column | str) -> Column:
    return F.lpad(F.hex(F.xxhash64(value)), 16, "0")


def _sort_key(content: Column) -> Column:
    """Concatenate the leading bytes with a hash that spreads texts sharing a prefix. This keeps range bounds short."""
    return F.concat(
        F.rpad(F.hex(F.substring(content, 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"),
        _hex_hash(content),
    )


def _range_sort_key() -> Column:
    return F.concat("key", _hex_hash("doc_id"))


def _id_order(keep: KeepPolicy) -> Column:
    return F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")


def _sample_range_bounds(keyed: DataFrame) -> list[str]:
    """Sample bounds that split the rows into one range per shuffle partition. They affect balance, not correctness."""
    num_ranges = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = _SAMPLES_PER_RANGE * num_ranges
    sampled = keyed.sample(
        min(1.0, sample_size / max(keyed.count(), 1)), seed=0
    ).select(_range_sort_key())
    keys = sorted(
        key
        for (key,) in collect_bounded(
            sampled.repartition(1), "samples", 3 * sample_size
        )
    )
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)}
        if keys
        else ()
    )


def _range_index(sort_key: Column, range_bounds: list[str]) -> Column:
    """Count the range bounds less than or equal to `sort_key` using binary search."""
    steps = [
        1 << bit for bit in reversed(range(max(len(range_bounds), 1).bit_length()))
    ]
    bounds_array = F.split(F.lit(",".join(range_bounds)), ",")

    def advance_search(state: Column, step: Column) -> Column:
        probe_index = state.passed + step
        next_index = F.when(
            F.try_element_at(bounds_array, probe_index) <= state.place, probe_index
        ).otherwise(state.passed)
        return state.withField("passed", next_index)

    initial_state = F.struct(sort_key.alias("place"), F.lit(0).alias("passed"))
    return F.aggregate(
        F.lit(steps), initial_state, advance_search, lambda state: state.passed
    )


def _number_duplicate_runs(
    keyed: DataFrame, content: Column, range_bounds: list[str], keep: KeepPolicy
) -> DataFrame:
    """Number the runs of identical content within each range and key. The first row of a run has the preferred id."""
    ordered_window = Window.partitionBy("range", "key").orderBy(
        "content", _id_order(keep).asc_nulls_last()
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        keyed.withColumn("range", _range_index(_range_sort_key(), range_bounds))
        .repartitionById(len(range_bounds) + 1, "range")
        .withColumn("content", content)
        .withColumn(
            "is_head",
            ~F.lag("content").over(ordered_window).eqNullSafe(F.col("content")),
        )
        .withColumns(
            {
                "run": F.count_if("is_head").over(running_window),
                "head_id": F.last(
                    F.when(F.col("is_head"), F.struct("doc_id")), ignorenulls=True
                )
                .over(running_window)
                .doc_id,
            }
        )
        .withColumn(
            "run_size", F.count("*").over(Window.partitionBy("range", "key", "run"))
        )
    )
