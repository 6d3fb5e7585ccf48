"""Executor-side trailing aggregation: merge sorted partial aggregates over window frames.

A partial aggregate is a short numeric vector, stored as one column of a 2D array. Partials are only
merged, never subtracted, so an outlier causes no rounding error once it has left the frame.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Small enough for the arrays to stay in cache and for the sort key across all groups to fit in 64 bits.
_PIECE_ROWS = 10_000


class WindowFrame(NamedTuple):
    """A frame of `span` ticks over which the partial aggregate columns `inputs` are merged into `outputs`."""

    inputs: Sequence[str]
    outputs: Sequence[str]
    span: int
    merge: MergeFunction
    empty: float


def merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge (count, mean, sum of squared deviations) using the Chan-Golub-LeVeque parallel variance algorithm."""
    count = a[0] + b[0]
    delta = b[1] - a[1]
    mean_shift = delta * (b[0] / np.maximum(count, 1))
    return np.stack(
        [count, a[1] + mean_shift, a[2] + b[2] + (delta * a[0]) * mean_shift]
    )


def merge_ranges(
    partials: np.ndarray, starts: np.ndarray, stops: np.ndarray, frame: WindowFrame
) -> np.ndarray:
    """Merge `partials[:, start:stop]` for each (start, stop) pair.

    Each range is decomposed into power-of-two blocks, and each pass doubles the block size.
    """
    merged = np.full((len(partials), len(starts)), frame.empty)
    starts, lengths = starts.copy(), stops - starts
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        block_size = 1 << bit
        active_ranges = np.flatnonzero(lengths & block_size)
        merged[:, active_ranges] = frame.merge(
            merged.take(active_ranges, axis=1),
            partials.take(starts[active_ranges], axis=1),
        )
        starts[active_ranges] += block_size
        partials = frame.merge(partials[:, :-block_size], partials[:, block_size:])
    return merged


def merge_frames(
    batches: Iterable[pa.RecordBatch],
    group: Sequence[str],
    carried: Sequence[str],
    frames: Sequence[WindowFrame],
) -> Iterator[pa.RecordBatch]:
    """Yield the pass-through columns `carried` and each frame's merged partials for every `_wanted` row.

    The batches must be sorted by `group` and then by `_offset`, the tick within the group.
    """
    max_span = max(frame.span for frame in frames)
    for table in _rebatch_by_group(batches, group):
        offsets = table["_offset"].to_numpy()
        # Combine group and offset into one sort key, spaced so that no frame overlaps the previous group.
        sort_keys = offsets + np.cumsum(_group_start_mask(table, group)) * (
            np.ptp(offsets) + max_span + 1
        )
        output_indices = np.flatnonzero(table["_wanted"].to_numpy())
        stops = np.searchsorted(sort_keys, sort_keys[output_indices])
        starts = {
            span: np.searchsorted(sort_keys, sort_keys[output_indices] - span)
            for span in {frame.span for frame in frames}
        }
        result = table.select(carried).take(output_indices)
        for frame in frames:
            partials = np.stack(
                [table[name].fill_null(frame.empty).to_numpy() for name in frame.inputs]
            )
            for name, values in zip(
                frame.outputs, merge_ranges(partials, starts[frame.span], stops, frame)
            ):
                result = result.append_column(name, pa.array(values))
        yield from result.to_batches()


def _group_start_mask(
    rows: pa.Table | pa.RecordBatch, group: Sequence[str]
) -> np.ndarray:
    """Return a mask that is true where a row's group differs from the previous row's."""
    is_group_start = np.zeros(len(rows), dtype=bool)
    for name in group:
        is_group_start[1:] |= pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_group_start


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group: Sequence[str]
) -> Iterator[pa.Table]:
    """Rechunk sorted batches at group boundaries so that no group is split across tables."""
    pending: list[pa.RecordBatch] = []
    chunks = (
        batch[start : start + _PIECE_ROWS]
        for batch in batches
        for start in range(0, len(batch), _PIECE_ROWS)
    )
    for chunk in chunks:
        group_starts = np.flatnonzero(_group_start_mask(chunk, group))
        if len(group_starts):
            yield pa.Table.from_batches(
                [*pending, chunk[: group_starts[-1]]]
            ).combine_chunks()
            pending, chunk = [], chunk[group_starts[-1] :]
        pending.append(chunk)
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()
