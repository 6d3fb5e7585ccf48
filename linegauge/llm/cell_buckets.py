"""Map-side and reduce-side steps for pairing each cell with the first cell that has the same signature.

There are about as many cells as words, and most signatures occur in only one document. Cells are therefore
shuffled just once, bucketed by signature and packed into one row per input batch and bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from linegauge.llm.compact_windows import PassageMatchConfig, signature_cells
from linegauge.llm.words import mix64

SOURCE_COLUMNS = ("source_id", "source_anchor")
PACKED_CELLS_SCHEMA = pa.schema({"bucket": pa.int64(), "cells": pa.binary()})
PAIRED_CELLS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["signature", "doc_id", "source_id"], pa.int64()),
        **dict.fromkeys(["source_anchor", "anchor", "first", "last"], pa.int32()),
    }
)


def _cell_dtype(settings: PassageMatchConfig) -> np.dtype:
    """Return the dtype of a packed cell.

    `first` and `last` are stored as offsets back from the anchor, which lies inside every span of the cell.
    """
    offset_dtype = np.min_scalar_type(-settings.span).newbyteorder("<")
    return np.dtype(
        [
            ("signature", "<u8"),
            ("doc_id", "<i8"),
            ("anchor", "<i4"),
            ("first", offset_dtype),
            ("last", offset_dtype),
        ]
    )


def cells_by_bucket(
    settings: PassageMatchConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the `signature_cells` of each batch, packed by bucket.

    To avoid skew from common passages, only a batch's first and last cell per signature go to that signature's
    bucket. Interior cells do not affect source selection, so they are salted across negative bucket ids
    and joined to their source later.
    """
    for batch in batches:
        if not (cell_batches := list(signature_cells(settings, [batch]))):
            continue
        table = pa.Table.from_batches(cell_batches)
        cells = np.empty(table.num_rows, _cell_dtype(settings))
        for name in cells.dtype.names:
            values = table[name].to_numpy()
            cells[name] = (
                cells["anchor"] - values if name in ("first", "last") else values
            )
        bucket_ids = (cells["signature"] % np.uint64(buckets)).view(np.int64)
        duplicate_indices, is_first = _find_duplicate_cells(cells)
        interior_indices = duplicate_indices[~is_first & ~np.roll(is_first, -1)]
        salted_hashes = mix64(
            cells["signature"][interior_indices]
            + cells["doc_id"][interior_indices].view(np.uint64)
            + interior_indices.view(np.uint64)
        )
        bucket_ids[interior_indices] = -1 - (salted_hashes % np.uint64(buckets)).view(
            np.int64
        )

        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(-buckets)), kind="stable"
        )
        bucket_ids, cells = bucket_ids[order], cells.take(order)
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=buckets))
        yield pa.record_batch(
            [
                bucket_ids[starts],
                [chunk.tobytes() for chunk in np.split(cells, starts)[1:]],
            ],
            schema=PACKED_CELLS_SCHEMA,
        )


def pair_cells(settings: PassageMatchConfig, packed_cells: pa.Table) -> pa.Table:
    """Return a bucket's cells whose signature occurs in multiple documents, with its first cell as their source.

    Interior cells are returned with a null source. Only interior and first cells keep `signature`, their join key.
    """
    cells = np.frombuffer(
        b"".join(packed_cells["cells"].to_pylist()), _cell_dtype(settings)
    )
    if packed_cells["bucket"][0].as_py() < 0:
        keep_signature = np.ones(len(cells), bool)
        source_columns = [
            pa.nulls(len(cells), PAIRED_CELLS_SCHEMA.field(name).type)
            for name in SOURCE_COLUMNS
        ]
    else:
        duplicate_indices, is_first = _find_duplicate_cells(cells)
        cells, group_ids = cells.take(duplicate_indices), is_first.cumsum() - 1
        first_cells = cells[is_first]
        last_cells = cells[np.roll(is_first, -1)]
        shared_indices = np.flatnonzero(
            (first_cells["doc_id"] < last_cells["doc_id"])[group_ids]
        )
        cells, keep_signature = cells.take(shared_indices), is_first[shared_indices]
        source_columns = [
            first_cells[name][group_ids[shared_indices]]
            for name in ("doc_id", "anchor")
        ]
    signatures = pa.array(cells["signature"].astype(np.int64), mask=~keep_signature)
    anchors = cells["anchor"].copy()
    positions = anchors, anchors - cells["first"], anchors - cells["last"]
    return pa.table(
        [signatures, cells["doc_id"].copy(), *source_columns, *positions],
        schema=PAIRED_CELLS_SCHEMA,
    )


def _find_duplicate_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of cells with a non-unique signature, and a mask marking the first of each signature.

    Indices are sorted by signature, document and anchor.
    """
    signatures = cells["signature"].copy()
    order = np.argsort(signatures)
    sorted_signatures = signatures[order]
    is_first = np.ones(len(cells), bool)
    is_first[1:] = sorted_signatures[1:] != sorted_signatures[:-1]
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    order = order[is_duplicate]
    is_first = is_first[is_duplicate]
    return (
        order[
            np.lexsort(
                (cells["anchor"][order], cells["doc_id"][order], is_first.cumsum())
            )
        ],
        is_first,
    )
