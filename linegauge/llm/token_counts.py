"""Update token counts incrementally after edits, without re-encoding whole documents.

`count_tokens` builds a segment tree per document; persist its output. `apply_edits` then re-encodes
only the few words around each edit and skips unedited documents.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linegauge.llm.batches import (
    apply_text_kernel,
    struct_array,
    text_bytes,
    iter_text_batches,
)
from linegauge.llm.documents import (
    select_id_and_text,
    prepare_lookup_join_side,
    deduplicate_by_id,
)
from linegauge.llm.segment_tree import (
    CHARS,
    TOKENS,
    Edit,
    SegmentTree,
    compute_leaf_counts,
    normalise_edits,
    recount_tokens,
    splice_text,
)
from linegauge.llm.tokenizing import ENCODING_BYTES, Encoder, distribute_tokenizer
from linegauge.sources.scratch import materialize

_EDITED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_edits": pa.int64(),
        "encoded_chars": pa.int64(),
        "n_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "tree": pa.binary(),
    }
)


def count_tokens(
    documents: DataFrame, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Count tokens per document, returning `doc_id`, `n_chars`, `n_tokens`, `tree` and the counted text's `text_hash`.

    Texts are never truncated, and a null or empty text has zero tokens. Rows with a null id are dropped,
    and duplicate ids keep the lexicographically greatest text. Empty input returns an empty result.
    Other columns are ignored.
    """
    encoder_factory = distribute_tokenizer(
        documents.sparkSession, tokenizer_path
    ).start_encoder
    return_type = "STRUCT<n_chars: BIGINT, n_tokens: BIGINT, tree: BINARY>"
    counts_col = apply_text_kernel(
        lambda: partial(_build_trees, encoder_factory()), return_type, ENCODING_BYTES
    )
    return (
        deduplicate_by_id(select_id_and_text(documents))
        .select(
            "doc_id",
            counts_col.alias("counted"),
            F.xxhash64(text_bytes()).alias("text_hash"),
        )
        .select("doc_id", "counted.*", "text_hash")
    )


def apply_edits(
    counts: DataFrame,
    documents: DataFrame,
    edits: DataFrame,
    *,
    tokenizer_path: str | None = None
) -> DataFrame:
    """Apply edits and return only the edited documents, with the `counts` columns, new `text`, `n_edits` and `encoded_chars`.

    An edit replaces code points `start` to `end` (exclusive) of document `doc_id` with `replacement`.
    Offsets refer to the text as it was counted. A null replacement deletes the range, and `end` is clamped
    to the text length. When edits overlap or share a start, only the first by start, end and replacement
    is applied, so duplicate edits apply once. Edits with any other null field, an unknown document or an
    invalid range are ignored, as are other columns. The job fails if an edited document's text has
    changed since it was counted.
    """
    change = F.struct(
        F.col("end").cast("long"),
        F.coalesce("replacement", F.lit("")).alias("replacement"),
    )
    # Keep one edit per in-bounds position, so each collected list is bounded by the document length.
    edit_lists = materialize(
        edits.where("0 <= start AND start <= end")
        .groupBy("doc_id", F.col("start").cast("long").alias("start"))
        .agg(F.min(change).alias("change"))
        .join(counts.select("doc_id", "n_chars"), "doc_id")
        .where("start <= n_chars")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "change.*")).alias("edits")),
        "edit-lists",
    )
    affected_docs = select_id_and_text(documents).join(
        prepare_lookup_join_side(edit_lists.select("doc_id"), "edited-ids"),
        "doc_id",
        "left_semi",
    )
    stale_error = F.raise_error(
        F.format_string("document %d has changed since it was counted", "doc_id")
    )
    tree = F.when(
        F.xxhash64(text_bytes()) == F.col("text_hash"), F.col("tree")
    ).otherwise(stale_error)
    docs_with_edits = (
        deduplicate_by_id(affected_docs)
        .join(
            edit_lists.join(counts.select("doc_id", "tree", "text_hash"), "doc_id"),
            "doc_id",
        )
        .select("doc_id", text_bytes().alias("text"), tree.alias("tree"), "edits")
    )
    encoder_factory = distribute_tokenizer(
        documents.sparkSession, tokenizer_path
    ).start_encoder
    edited_docs = docs_with_edits.mapInArrow(
        partial(_edit_partition, encoder_factory), from_arrow_schema(_EDITED_SCHEMA)
    )
    return edited_docs.withColumn("text_hash", F.xxhash64(text_bytes()))


def upsert_token_counts(counts: DataFrame, edited_docs: DataFrame) -> DataFrame:
    """Upsert the output of `apply_edits` into `counts` by `doc_id`, ready for further edits."""
    return counts.join(edited_docs, "doc_id", "left_anti").unionByName(
        edited_docs.select(*counts.columns)
    )


def _build_trees(encoder: Encoder, texts: list[bytes]) -> pa.StructArray:
    trees = [SegmentTree.over(leaves) for leaves in compute_leaf_counts(encoder, texts)]
    return struct_array(
        n_chars=[tree.total(CHARS) for tree in trees],
        n_tokens=[tree.total(TOKENS) for tree in trees],
        tree=[tree.sums.tobytes() for tree in trees],
    )


def _edit_partition(
    start_encoder: Callable[[], Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = start_encoder()
    for batch in batches:
        for row_slice, _ in iter_text_batches(batch["text"]):
            yield pa.RecordBatch.from_pylist(
                [_edit_row(encoder, row) for row in batch[row_slice].to_pylist()],
                _EDITED_SCHEMA,
            )


def _edit_row(encoder: Encoder, row: dict) -> dict:
    text = row["text"].decode()
    tree = SegmentTree.from_bytes(row["tree"])
    edits = normalise_edits((Edit(*edit.values()) for edit in row["edits"]), len(text))
    encoded_chars = recount_tokens(tree, text, edits, encoder)
    return {
        "doc_id": row["doc_id"],
        "text": splice_text(text, 0, len(text), edits),
        "n_edits": len(edits),
        "encoded_chars": encoded_chars,
        "n_chars": tree.total(CHARS),
        "n_tokens": tree.total(TOKENS),
        "tree": tree.sums.tobytes(),
    }
