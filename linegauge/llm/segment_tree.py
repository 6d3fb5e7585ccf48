"""A segment tree for incrementally updating a document's token count after edits."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

import numpy as np

from linegauge.llm.tokenizing import Encoder
from linegauge.llm.words import to_code_point_offsets

CHARS, TOKENS = 0, 1
_LEAF_SEGMENTS = 16
_FULL_LEAF_TOKENS = 256


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class SegmentTree:
    """Array-backed tree: node 1 is the root, node `i` has children `2i` and `2i + 1`, and leaves fill the second half.

    Each node stores its subtree's code point and token counts. A leaf covers a few pre-token segments or is empty.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> Self:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), "<i4")
        sums[width : width + len(leaves)] = leaves
        while width > 1:
            sums[width // 2 : width] = (
                sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def width(self) -> int:
        return len(self.sums) // 2

    def total(self, metric: int) -> int:
        return int(self.sums[1, metric])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing code point `position`, or of the nearest leaf."""
        position = max(min(position, self.total(CHARS) - 1), 0)
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.sums[node, CHARS]:
                start += int(self.sums[node, CHARS])
                node += 1
        return node - self.width, start, start + int(self.sums[node, CHARS])

    def replace(self, first_leaf: int, stop_leaf: int, leaves: np.ndarray) -> None:
        """Replace the leaves in `[first_leaf, stop_leaf)` and update their ancestors' sums.

        Extra leaves are merged into the last slot. If that slot overflows, the tree is rebuilt to fit them,
        which reindexes the following leaves but requires no re-encoding.
        """
        slots = np.zeros((stop_leaf - first_leaf, 2), np.int64)
        np.add.at(slots, np.minimum(np.arange(len(leaves)), len(slots) - 1), leaves)
        low = self.width + first_leaf
        high = self.width + stop_leaf
        if len(leaves) > len(slots) and slots[-1, TOKENS] > _FULL_LEAF_TOKENS:
            tail = self.sums[high:]
            self.sums = self.over(
                np.vstack(
                    [self.sums[self.width : low], leaves, tail[tail[:, CHARS] > 0]]
                )
            ).sums
            return
        self.sums[low:high] = slots
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[low:high] = (
                self.sums[2 * low : 2 * high : 2]
                + self.sums[2 * low + 1 : 2 * high : 2]
            )


def compute_leaf_counts(encoder: Encoder, texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the per-leaf code point and token counts for each text."""
    encoded = encoder.encode(texts)
    segment_offsets = encoded.first_segments
    leaf_starts = [
        np.arange(low, high, _LEAF_SEGMENTS)
        for low, high in zip(segment_offsets, segment_offsets[1:])
    ]
    bounds = np.concatenate([*leaf_starts, segment_offsets[-1:]])
    prefix_sums = np.column_stack(
        [
            to_code_point_offsets(b"".join(texts), encoded.byte_bounds[bounds]),
            encoded.id_bounds[bounds],
        ]
    )
    return np.split(
        np.diff(prefix_sums, axis=0),
        np.cumsum([len(starts) for starts in leaf_starts], dtype=int),
    )[:-1]


def normalise_edits(edits: Iterable[Edit], length: int) -> list[Edit]:
    """Sort edits, clamp their ends to the text length, and drop any that start inside an earlier edit."""
    valid_edits: list[Edit] = []
    for edit in sorted(edits):
        if not valid_edits or edit.start >= valid_edits[-1].end:
            valid_edits.append(edit._replace(end=min(edit.end, length)))
    return valid_edits


def splice_text(text: str, low: int, high: int, edits: Sequence[Edit]) -> str:
    """Return `text[low:high]` with `edits` applied. Edits must be sorted, disjoint and within that range."""
    parts = []
    for edit in edits:
        parts += [text[low : edit.start], edit.replacement]
        low = edit.end
    return "".join([*parts, text[low:high]])


class _EditRegion(NamedTuple):
    first_leaf: int
    stop_leaf: int
    low: int
    high: int
    edits: list[Edit]


def recount_tokens(
    tree: SegmentTree, text: str, edits: Sequence[Edit], encoder: Encoder
) -> int:
    """Update the tree for sorted, disjoint edits and return the number of code points re-encoded.

    A leaf boundary remains a pre-token boundary as long as the characters on both sides are unchanged.
    Each region therefore runs from the leaf of the character before an edit to that of the character after it.
    """
    regions: list[_EditRegion] = []
    for edit in edits:
        first_leaf, low, _ = tree.locate(edit.start - 1)
        last_leaf, _, high = tree.locate(edit.end)
        if regions and first_leaf < regions[-1].stop_leaf:
            regions[-1] = regions[-1]._replace(stop_leaf=last_leaf + 1, high=high)
        else:
            regions.append(_EditRegion(first_leaf, last_leaf + 1, low, high, []))
        regions[-1].edits.append(edit)

    edited_texts = [
        splice_text(text, region.low, region.high, region.edits) for region in regions
    ]
    leaf_counts = compute_leaf_counts(encoder, [part.encode() for part in edited_texts])
    for region, leaves in zip(reversed(regions), reversed(leaf_counts)):
        tree.replace(region.first_leaf, region.stop_leaf, leaves)
    return sum(map(len, edited_texts))
