"""Compact windows, based on Peng, Wang and Deng (2023): the min-hashes of all subsequences in linear space.

In the Cartesian tree of a text's token hashes, each node holds the minimum hash of its subtree's range.
Every subsequence within that range that contains the node has that min-hash, so the triple
(left, centre, right) represents all of them. Only about two nodes per minimum-length span are wide
enough to be kept. The tokens are word shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linegauge.llm.batches import iter_document_batches
from linegauge.llm.words import (
    Words,
    combine_hashes,
    mix64,
    rolling_hashes,
    sorted_distinct,
)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for near-duplicate passage matching.

    A passage has at least `min_words` words. Each span of `min_words` words is compared with the aligned span of
    the source as sets of `shingle_words`-word shingles, and needs a Jaccard similarity of at least `percent`.
    Where spans fail, longer passages bounded by shared shingles are compared as a whole at the same threshold.
    These also need `min_words` words in the source, and end at a full span with no shared shingle. Words
    inserted between two independently matched passages are kept.

    Spans become candidates when they share all `band_hashes` min-hashes in one of `bands` LSH bands. This always
    holds for exact duplicates, and otherwise has probability `1 - (1 - J ** band_hashes) ** bands` per span.
    `bands` defaults to the fewest that miss a span at the threshold with probability at most `miss_rate`.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    bands: int | None = None
    band_hashes: int = 2
    miss_rate: float = 0.001

    def __post_init__(self):
        if not (0 < self.shingle_words <= self.min_words and 0 < self.percent <= 100):
            raise ValueError(f"not a possible kind of passage: {self}")
        if self.band_hashes < 1 or (self.bands is not None and self.bands < 1):
            raise ValueError("at least one band of one hash is needed")
        if not 0 < self.miss_rate < 1:
            raise ValueError("the miss rate must lie between 0 and 1")
        if self.bands is None:
            collision_prob = (self.percent / 100) ** self.band_hashes
            object.__setattr__(
                self,
                "bands",
                (
                    math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
                    if collision_prob < 1
                    else 1
                ),
            )

    @property
    def span(self) -> int:
        """The number of shingles in a span of `min_words` words."""
        return self.min_words - self.shingle_words + 1

    @property
    def reach(self) -> int:
        """A strict upper bound on the shingles in a similar passage whose spans all fail due to word substitutions."""
        mismatch_numerator = 100 - self.percent
        mismatch_denominator = 100 + self.percent
        mismatches_to_fail = self.span * mismatch_numerator // mismatch_denominator + 1
        return self.span * (
            1
            + mismatch_numerator
            * (self.span - 1)
            // (
                mismatches_to_fail * mismatch_denominator
                - mismatch_numerator * self.span
            )
        )


class Windows(NamedTuple):
    """Subsequences that start in `left..centre` and end in `centre..right` have their minimum at `centre`."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def compact_windows(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, min_width: int
) -> Windows:
    """Return the Cartesian tree nodes at least `min_width` wide for disjoint, sorted, inclusive ranges of `hashes`.

    All trees are built one level at a time. Ties are broken by an invertible hash of the position, which keeps
    trees shallow for repetitive text and lets the position be recovered from the minimum key.
    """
    keys = np.empty(len(hashes) + 1, "<u8")
    keys[:-1], keys[-1] = hashes, 0
    np.multiply(
        np.arange(len(hashes), dtype=np.uint32),
        np.uint32(_HASH_MULTIPLIER),
        out=keys[:-1].view("<u4")[::2],
    )
    levels = [np.empty((3, 0), np.int64)]
    while len(active_indices := (rights - lefts >= min_width - 1).nonzero()[0]):
        lefts = lefts[active_indices]
        rights = rights[active_indices]
        min_keys = np.minimum.reduceat(keys, _interleave(lefts, rights + 1))[::2]
        centres = (min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK).view(
            np.int64
        )
        levels.append(np.array([lefts, centres, rights]))
        lefts = _interleave(lefts, centres + 1)
        rights = _interleave(centres - 1, rights)
    nodes = np.hstack(levels)
    return Windows(*nodes.take(np.argsort(nodes[1]), axis=1))


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    interleaved = np.empty(2 * len(even), np.int64)
    interleaved[::2], interleaved[1::2] = even, odd
    return interleaved


def signature_cells(
    settings: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each band's cells: intervals `first..last` of word offsets where spans with the same `signature` start.

    Cells come from an interval join of the band's compact windows. `anchor` is the position of the first min-hash.
    """
    span = settings.span
    multipliers = mix64(
        np.arange(1, settings.bands * settings.band_hashes + 1, dtype=np.uint64)
    ) | np.uint64(1)
    for doc_ids, texts in iter_document_batches(batches):
        words = Words(texts)
        shingles = rolling_hashes(words.hashes(), settings.shingle_words)
        ranges = words.bounds[:-1], words.bounds[1:] - settings.shingle_words
        for band in multipliers.reshape(settings.bands, -1):
            trees = [
                compact_windows(shingles * multiplier, *ranges, span)
                for multiplier in band
            ]
            interval_starts = [
                np.maximum(tree.left, tree.centre - span + 1) for tree in trees
            ]
            interval_ends = [
                np.minimum(tree.centre, tree.right - span + 1) for tree in trees
            ]
            # Each tree's intervals partition the start positions, so every interval boundary is a cell boundary.
            cell_starts, cell_ends = sorted_distinct(
                np.concatenate(interval_starts)
            ), sorted_distinct(np.concatenate(interval_ends))
            centres = [
                tree.centre[np.searchsorted(ends, cell_starts)]
                for tree, ends in zip(trees, interval_ends)
            ]
            signature = np.full(len(cell_starts), band[0])
            for centre in centres:
                signature = combine_hashes(signature, shingles[centre])

            doc_indices = np.searchsorted(words.bounds, cell_starts, "right") - 1
            doc_offsets = words.bounds[doc_indices]
            yield pa.record_batch(
                {
                    "signature": signature.view(np.int64),
                    "doc_id": doc_ids.take(doc_indices),
                    "first": np.int32(cell_starts - doc_offsets),
                    "last": np.int32(cell_ends - doc_offsets),
                    "anchor": np.int32(centres[0] - doc_offsets),
                }
            )
