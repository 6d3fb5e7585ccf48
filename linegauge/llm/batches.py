"""Helpers for passing whole texts to Python workers in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Kernel = Callable[[list[bytes]], pa.Array]

# Intermediate arrays are several times larger than the input texts, and are fastest when they fit in CPU cache.
BATCH_BYTES = 1 << 20


def text_bytes(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes. Nulls become empty and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices that each total about `target_size`. Oversized items are never split."""
    bucket = (np.cumsum(sizes) - sizes) // target_size
    boundaries = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(sizes)]
    return map(slice, boundaries[:-1], boundaries[1:])


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), batch_bytes):
        yield row_slice, texts[row_slice].to_numpy(zero_copy_only=False).tolist()


def iter_document_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield (ids, texts) from record batches with a `doc_id` column and a `text` column encoded by `text_bytes`."""
    for batch in batches:
        for row_slice, texts in iter_text_batches(batch["text"], batch_bytes):
            yield batch["doc_id"][row_slice], texts


def apply_text_kernel(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a batch kernel to `text`, producing one value per row. `kernel_factory` is called once per task."""

    @F.arrow_udf(return_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for _, texts in iter_text_batches(batch, batch_bytes):
                yield kernel(texts)

    return compute(text_bytes())


def struct_array(**fields: pa.Array | np.ndarray | Sequence) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
