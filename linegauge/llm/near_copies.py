"""Near-deduplication with bottom-k sketches from a single hash function.

1. Deduplicate documents with identical shingle sets.
2. Build an inverted index of sketch values. Similar documents share most of their sketches, and therefore
   one of their rarest values, so only those are indexed (prefix filtering). This avoids posting lists for
   common phrases and leaves mostly unique documents out of the index.
3. Compare the members of each posting list with its most central member. This connects a cluster of
   near duplicates in linear time, regardless of its size.
4. For posting lists that still span multiple components, compare exhaustively across those components
   in tiles of bounded size. No candidate is skipped, and candidate pairs are never materialized.

Each comparison estimates the Jaccard index from the sketch of the union and verifies it on the full sets.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.llm.batches import apply_text_kernel
from linegauge.llm.bottom_k import (
    SimilarityConfig,
    find_tile_edges,
    packed_sets,
    sketch_texts,
)
from linegauge.llm.components import connected_components
from linegauge.llm.documents import (
    select_id_and_text,
    prepare_lookup_join_side,
    deduplicate_by_id,
    prepare_skew_join_side,
)
from linegauge.sources.scratch import materialize

BLOCK_SHINGLES = 1_000_000

# Fixed overhead added to each document's shingle count, so that the number of documents per block is also bounded.
_DOCUMENT_WEIGHT = 1000


def find_near_duplicates(
    documents: DataFrame,
    settings: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` per document.

    Texts of any length are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle
    is a single shingle; a null or blank text has no shingles and matches nothing. The similarity threshold
    is inclusive. Rows with a null id are dropped, and for duplicate ids the text that sorts last is used.
    Empty input returns an empty result. Other columns are ignored. `block_shingles` only affects task size.
    """
    return _cluster_documents(
        select_id_and_text(deduplicate_by_id(documents)), settings, block_shingles
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, per document kept by `find_near_duplicates`, plus any rows with a null id."""
    unique_docs = deduplicate_by_id(documents)
    drop_ids = (
        _cluster_documents(select_id_and_text(unique_docs), settings, BLOCK_SHINGLES)
        .filter("NOT kept")
        .select("doc_id")
    )
    drop_ids = prepare_lookup_join_side(drop_ids, "near-copies")
    deduplicated = unique_docs.join(
        drop_ids, unique_docs.doc_id == drop_ids.doc_id, "left_anti"
    )
    return deduplicated.union(documents.filter(F.isnull("doc_id")))


def _cluster_documents(
    texts: DataFrame, settings: SimilarityConfig, block_shingles: int
) -> DataFrame:
    return_type = (
        "STRUCT<n_shingles: BIGINT, fingerprint: BINARY, sketch: ARRAY<BIGINT>>"
    )
    sketch = apply_text_kernel(lambda: partial(sketch_texts, settings), return_type)
    sketches = materialize(
        texts.select("doc_id", sketch.alias("set")).select("doc_id", "set.*"),
        "sketches",
    )
    duplicates = _find_identical_shingle_sets(sketches)
    postings = _build_inverted_index(
        sketches.join(duplicates, "doc_id", "left_anti"), settings
    )

    candidates = texts.join(
        prepare_lookup_join_side(
            postings.filter("is_rarest").select("doc_id"), "listed-ids"
        ),
        "doc_id",
        "left_semi",
    )
    shingles = apply_text_kernel(lambda: partial(packed_sets, settings), "BINARY")
    shingle_sets = materialize(
        candidates.select("doc_id", shingles.alias("shingles")), "shingle-sets"
    )
    find_edges = partial(
        _find_similarity_edges,
        sets=shingle_sets,
        settings=settings,
        block_shingles=block_shingles,
    )

    singletons = postings.withColumns(
        {"component_id": F.col("doc_id"), "component_size": F.lit(1)}
    )
    star_edges = find_edges(_build_candidate_groups(singletons), exhaustive=False)
    cross_edges = find_edges(
        _build_candidate_groups(
            _with_components(postings, connected_components(star_edges))
        ),
        exhaustive=True,
    )
    components = connected_components(star_edges.union(cross_edges))

    return (
        sketches.join(duplicates, "doc_id", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(first_id, doc_id) AS first_id")
        .join(components.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, first_id) AS component_id"
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return documents that duplicate the shingle set of a smaller id, with the smallest such id as `first_id`."""
    fingerprints = sketches.filter(F.isnotnull("fingerprint")).select(
        "doc_id", "fingerprint"
    )
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    duplicates = prepare_lookup_join_side(
        groups.filter("size > 1").drop("size"), "repeated-sets"
    )
    return prepare_lookup_join_side(
        fingerprints.join(duplicates, "fingerprint")
        .filter("doc_id != first_id")
        .drop("fingerprint"),
        "twins",
    )


def _build_inverted_index(sketches: DataFrame, settings: SimilarityConfig) -> DataFrame:
    """Return one posting per document and indexed `value`, with the value's `rarity` rank in that sketch.

    A sketch that must share `min_overlap` values shares at least one outside its `min_overlap - 1` most frequent.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    shared_values = prepare_skew_join_side(
        postings.groupBy("value").count().filter("count > 1"), "shared-values"
    )
    sketch_size = f"least(n_shingles, {settings.sketch_size})"
    min_overlap = f"least(({settings.percent} * {sketch_size} + 99) div 100, {settings.fewest_common()})"
    return materialize(
        postings.join(shared_values, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value"))).value.alias(
                "shared"
            )
        )
        .filter(f"size(shared) >= {min_overlap}")
        .selectExpr(
            "doc_id",
            "n_shingles",
            f"{sketch_size} - size(shared) AS unshared",
            f"posexplode(slice(shared, 1, size(shared) - {min_overlap} + 1)) AS (place, value)",
        )
        .selectExpr(
            "value",
            "doc_id",
            "n_shingles",
            "unshared + place AS rarity",
            "place = 0 AS is_rarest",
        ),
        "inverted-lists",
    )


def _with_components(postings: DataFrame, components: DataFrame) -> DataFrame:
    sizes = prepare_lookup_join_side(
        components.groupBy("component_id").agg(F.count("*").alias("component_size")),
        "sizes",
    )
    component_lookup = prepare_lookup_join_side(
        components.join(sizes, "component_id"), "sized-components"
    )
    return postings.join(component_lookup, "doc_id", "left").withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Group posting lists that span multiple components by `head`: their largest, then most central, component.

    A cluster's posting lists share the same head, so its documents are compared once rather than once per list.
    """
    head = F.min_by(
        "component_id", F.struct(-F.col("component_size"), "rarity", "component_id")
    )
    spans_components = F.min("component_id") < F.max("component_id")
    heads = (
        postings.groupBy("value")
        .agg(head.alias("head"), spans_components.alias("mixed"))
        .filter("mixed")
        .drop("mixed")
    )
    members = postings.join(prepare_skew_join_side(heads, "list-heads"), "value")
    return materialize(
        members.select("head", "doc_id", "component_id", "n_shingles").distinct(),
        "neighbourhoods",
    )


def _find_similarity_edges(
    members: DataFrame,
    *,
    exhaustive: bool,
    sets: DataFrame,
    settings: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Compare each candidate group's non-head members with its head component and, if `exhaustive`, with each other.

    Non-head members are assigned to the first blocks and the head component to the rest. A tile is a pair of blocks.
    """

    def build_block_count_sql(predicate: str) -> str:
        return f"int(ceil(sum(n_shingles + {_DOCUMENT_WEIGHT}) FILTER (WHERE {predicate}) / {block_shingles}))"

    in_head = "component_id = head"
    block_counts = members.groupBy("head").agg(
        F.expr(build_block_count_sql(f"NOT {in_head}")).alias("outer_blocks"),
        F.expr(build_block_count_sql(in_head)).alias("inner_blocks"),
    )
    first_partner_block = "0" if exhaustive else "outer_blocks"
    tile_assignments = (
        members.join(prepare_lookup_join_side(block_counts, "block-counts"), "head")
        .join(sets, "doc_id")
        .selectExpr(
            "head",
            "component_id",
            "shingles",
            f"""if({in_head}, outer_blocks + pmod(xxhash64(doc_id), inner_blocks), pmod(xxhash64(doc_id), outer_blocks))
                AS block""",
            f"""explode(if({in_head}, sequence(0, outer_blocks - 1),
                sequence({first_partner_block}, outer_blocks + inner_blocks - 1))) AS partner""",
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    min_overlap = settings.fewest_common()

    def compare_tile(tile: pa.Table) -> pa.Table:
        return find_tile_edges(settings, min_overlap, tile)

    return materialize(
        tile_assignments.groupBy("head", "low", "high").applyInArrow(
            compare_tile, "left BIGINT, right BIGINT"
        ),
        "links",
    )
