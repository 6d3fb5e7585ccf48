"""Detect and remove exact and near-duplicate passages across documents.

1. `compact_windows` groups each document's sliding windows into cells that share a MinHash signature.
2. Each cell is paired with the first cell in the corpus with the same signature, so a passage with a million
   occurrences produces only a million candidates.
3. Cells that align with the same source at the same shift are merged into intervals, and every window
   in an interval is verified against the source by exact Jaccard similarity. Where windows fail
   verification, the longer enclosing passages are verified as a whole.
4. Two documents can share a window that is missing from the first cell of their signature. Windows with
   no exact match are therefore also grouped by a hash of the full window, so no exact duplicate is missed.
5. Candidates that still have unmatched words are compared with the other earlier members of their signatures,
   in tiles of bounded size. Identical members are deduplicated first, and pairs are never materialized.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from linegauge.llm.batches import apply_text_kernel, text_bytes
from linegauge.llm.cell_buckets import (
    PACKED_CELLS_SCHEMA,
    PAIRED_CELLS_SCHEMA,
    SOURCE_COLUMNS,
    cells_by_bucket,
    pair_cells,
)
from linegauge.llm.compact_windows import PassageMatchConfig
from linegauge.llm.documents import (
    select_id_and_text,
    prepare_lookup_join_side,
    deduplicate_by_id,
    prepare_skew_join_side,
)
from linegauge.llm.passage_checks import (
    CUT,
    SHINGLE_BYTES,
    VERIFIED,
    cut_passages,
    packed_shingles,
    verify_documents,
)
from linegauge.llm.passage_tiles import FOUND, MEMBERS, match_tile, member_excerpts
from linegauge.sources.scratch import materialize

# Approximate number of cells per bucket in the worst case, where every word is one letter long.
_BUCKET_CELLS = 2_000_000

# Cells are merged only within a source region of this many words, which bounds the size of a candidate.
_INTERVAL_WORDS = 2048

# Each candidate joins to one page of its source, so a long, frequently quoted source is not copied in full
# and does not become a hot join key.
_PAGE_WORDS = 8192

# Approximate number of shingles per block. A tile is a pair of blocks.
_BLOCK_SHINGLES = 500_000


def find_repeated_passages(
    documents: DataFrame, settings: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Find passages that also occur in a document with a smaller id.

    Returns `doc_id`, `start` and `end` (word offsets, end exclusive), `source_id`, `source_start` and
    `similarity`: the minimum over the passage's windows, or its overall similarity if it was verified as a
    whole. Rows may overlap, and a long passage may span several rows.

    Texts of any length are split on ASCII whitespace, with A-Z lowercased. Null, empty and short texts
    produce no passages, and repeats confined to one document are not reported. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the greatest text. Empty input gives empty output.
    Other columns are ignored.
    """
    return _find_passages(deduplicate_by_id(select_id_and_text(documents)), settings)


def remove_repeated_passages(
    documents: DataFrame, settings: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove the passages detected by `find_repeated_passages`, keeping only first occurrences.

    Returns one row per document: `doc_id`, the remaining `text`, `n_passages` (disjoint spans removed),
    `removed_words` and the sorted `source_ids`. A text with no duplicate passages is unchanged, even if null.
    """
    texts = deduplicate_by_id(select_id_and_text(documents))
    removal_spans = materialize(
        _find_passages(texts, settings)
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.array("start", "end")).alias("spans"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        ),
        "passage-cuts",
    )
    affected_ids = prepare_lookup_join_side(removal_spans.select("doc_id"), "cut-ids")
    removal_result = F.arrow_udf(cut_passages, from_arrow_type(CUT))(
        text_bytes(), "spans"
    )
    deduplicated = (
        texts.join(affected_ids, "doc_id", "left_semi")
        .join(removal_spans.hint("shuffle_hash"), "doc_id")
        .select("doc_id", removal_result.alias("cut"), "source_ids")
        .select("doc_id", "cut.*", "source_ids")
    )
    unchanged = texts.join(affected_ids, "doc_id", "left_anti")
    return deduplicated.union(
        unchanged.selectExpr("*", "0L", "0L", "CAST(array() AS ARRAY<BIGINT>)")
    )


def _find_passages(texts: DataFrame, settings: PassageMatchConfig) -> DataFrame:
    candidates = _candidates(texts, settings)
    candidate_ids = prepare_lookup_join_side(
        candidates.select("doc_id").distinct(), "candidate-ids"
    )
    shingles_col = apply_text_kernel(
        lambda: partial(packed_shingles, settings), "BINARY"
    ).alias("shingles")
    shingles = materialize(
        texts.join(candidate_ids, "doc_id", "left_semi").select("doc_id", shingles_col),
        "shingles",
    )

    start = f"greatest(first + shift - {settings.reach}, 0)"
    end = f"last + shift + {settings.span + settings.reach}"
    excerpt = f"substring(source, {SHINGLE_BYTES} * ({start} % {_PAGE_WORDS}) + 1, {SHINGLE_BYTES} * ({end} - {start}))"
    candidate = f"struct(source_id, shift, first, last, if(source_id = doc_id, NULL, {excerpt}) AS excerpt)"
    verified = materialize(
        candidates.withColumn("page", F.expr(f"int({start} div {_PAGE_WORDS})"))
        .join(_paginate_shingles(shingles, settings), ["source_id", "page"])
        .selectExpr("doc_id", f"{candidate} AS candidate")
        .groupBy("doc_id")
        .agg(F.collect_list("candidate").alias("candidates"))
        .join(shingles, "doc_id")
        .mapInArrow(partial(verify_documents, settings), from_arrow_schema(VERIFIED)),
        "verified-passages",
    )
    matches = verified.select("doc_id", F.inline("passages")).unionByName(
        _match_remaining_exact_passages(verified, settings)
    )
    matches = materialize(matches, "first-passages")
    return matches.unionByName(
        _find_near_duplicate_passages(
            _build_region_members(candidates, shingles, matches, settings), settings
        )
    )


def _paginate_shingles(shingles: DataFrame, settings: PassageMatchConfig) -> DataFrame:
    """Split each document's shingles into pages that overlap by the maximum candidate excerpt length."""
    overlap = _INTERVAL_WORDS + 2 * (settings.span + settings.reach)
    stride_bytes = SHINGLE_BYTES * _PAGE_WORDS
    page_bytes = SHINGLE_BYTES * (_PAGE_WORDS + overlap)
    pages = f"transform(sequence(1, length(whole), {stride_bytes}), byte -> substring(whole, byte, {page_bytes}))"
    # Bind the column to a lambda variable so it is copied from the row once instead of once per page.
    indexed_pages = (
        f"posexplode(transform(array(shingles), whole -> {pages})[0]) AS (page, source)"
    )
    return shingles.selectExpr("doc_id AS source_id", indexed_pages)


def _candidates(texts: DataFrame, settings: PassageMatchConfig) -> DataFrame:
    """Generate window intervals `first..last` that may match document `source_id` at an offset of `shift` words.

    Includes the source's own cells. All cells with the same signature get the same `source_id` and `region`.
    """
    encoded = texts.select("doc_id", text_bytes().alias("text"))
    (total_bytes,) = texts.select(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    n_buckets = 1 + total_bytes * settings.bands * settings.band_hashes // (
        settings.span * _BUCKET_CELLS
    )
    packed_cells = encoded.mapInArrow(
        partial(cells_by_bucket, settings, n_buckets),
        from_arrow_schema(PACKED_CELLS_SCHEMA),
    )

    def pair_bucket_cells(bucket: pa.Table) -> pa.Table:
        return pair_cells(settings, bucket)

    shared_cells = materialize(
        packed_cells.groupBy("bucket").applyInArrow(
            pair_bucket_cells, from_arrow_schema(PAIRED_CELLS_SCHEMA)
        ),
        "shared-cells",
    )

    sources = shared_cells.where("doc_id = source_id AND signature IS NOT NULL").select(
        "signature", *SOURCE_COLUMNS
    )
    resolved_cells = (
        shared_cells.where("source_id IS NULL")
        .drop(*SOURCE_COLUMNS)
        .join(sources.hint("shuffle_hash"), "signature")
    )
    return materialize(
        shared_cells.where("source_id IS NOT NULL")
        .unionByName(resolved_cells)
        .withColumn("shift", F.expr("source_anchor - anchor"))
        .groupBy(
            "doc_id",
            "source_id",
            "shift",
            F.expr(f"source_anchor div {_INTERVAL_WORDS}").alias("region"),
        )
        .agg(F.min("first").alias("first"), F.max("last").alias("last")),
        "candidate-passages",
    )


def _match_remaining_exact_passages(
    verified: DataFrame, settings: PassageMatchConfig
) -> DataFrame:
    """Match unresolved windows by hash to those of earlier documents, merging consecutive ones into passages."""
    unresolved_windows = verified.select(
        "doc_id", F.inline(F.arrays_zip("open_starts", "open_hashes"))
    )
    unresolved_windows = unresolved_windows.toDF("doc_id", "start", "stretch")
    hash_groups = unresolved_windows.groupBy("stretch").agg(
        F.min(F.struct("doc_id", "start")).alias("source"),
        F.max("doc_id").alias("last_id"),
    )
    sources = hash_groups.where("source.doc_id < last_id").selectExpr(
        "stretch", "source.doc_id AS source_id", "source.start AS source_start"
    )
    alignment_spec = Window.partitionBy("doc_id", "source_id", "shift").orderBy("start")
    return (
        unresolved_windows.join(
            prepare_skew_join_side(sources, "shared-stretches"), "stretch"
        )
        .where("doc_id != source_id")
        .withColumn("shift", F.col("source_start") - F.col("start"))
        .withColumn("run", F.col("start") - F.row_number().over(alignment_spec))
        .groupBy("doc_id", "source_id", "shift", "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + settings.min_words).alias("end"),
        )
        .selectExpr(
            "doc_id",
            "start",
            "end",
            "source_id",
            "start + shift AS source_start",
            "1D AS similarity",
        )
    )


def _build_region_members(
    candidates: DataFrame,
    shingles: DataFrame,
    matches: DataFrame,
    settings: PassageMatchConfig,
) -> DataFrame:
    """Return candidates and their shingles for regions that contain more than the one pair already verified.

    Identical candidates are kept only for the first document, since the rest were found as exact matches.
    """
    multi_pair_regions = (
        candidates.groupBy("source_id", "region")
        .count()
        .where("count > 2")
        .drop("count")
    )
    matched_spans = matches.groupBy("doc_id").agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    members = materialize(
        candidates.join(
            prepare_lookup_join_side(multi_pair_regions, "crowded-regions"),
            ["source_id", "region"],
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list(
                F.struct("source_id", "region", "shift", "first", "last")
            ).alias("candidates")
        )
        .join(matched_spans, "doc_id", "left")
        .join(shingles, "doc_id")
        .mapInArrow(partial(member_excerpts, settings), from_arrow_schema(MEMBERS)),
        "region-members",
    )
    id_ranges = members.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = prepare_lookup_join_side(
        id_ranges.where("first_id < last_id").drop("last_id"), "identical-members"
    )
    return (
        members.join(duplicates, "fingerprint", "left")
        .where("doc_id = coalesce(first_id, doc_id)")
        .drop("first_id")
    )


def _find_near_duplicate_passages(
    members: DataFrame, settings: PassageMatchConfig
) -> DataFrame:
    """Find passages shared between members of a region, using tiles that cover every pair of members."""
    n_blocks = F.expr(
        f"int(ceil(sum(length(shingles)) / {SHINGLE_BYTES * _BLOCK_SHINGLES}))"
    ).alias("blocks")
    region_blocks = members.groupBy("source_id", "region").agg(
        n_blocks, F.bool_or("is_open").alias("any_open")
    )
    tile_assignments = (
        members.join(
            prepare_lookup_join_side(region_blocks.where("any_open"), "region-blocks"),
            ["source_id", "region"],
        )
        .withColumn("block", F.expr("pmod(xxhash64(doc_id, shift), blocks)"))
        .withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            *members.columns,
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )

    def find_tile_matches(tile: pa.Table) -> pa.Table:
        return match_tile(settings, tile)

    tiles = tile_assignments.groupBy("source_id", "region", "low", "high")
    return tiles.applyInArrow(find_tile_matches, from_arrow_schema(FOUND)).distinct()
