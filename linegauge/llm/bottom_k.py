"""Shingle sets and bottom-k sketches: the executor-side code for near-deduplication.

A set is stored as a sorted array of 64-bit shingle hashes, so its sketch is its first k values.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from linegauge.llm.batches import struct_array
from linegauge.llm.words import Words, rolling_hashes, sorted_distinct


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.
    Sketches of `sketch_size` values miss a matching pair with probability at most `miss_rate`,
    and never when the union of the two sets has at most `sketch_size` values.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.fewest_common() < 1
        ):
            raise ValueError(f"these settings cannot keep their miss rate: {self}")

    def fewest_common(self) -> int:
        """Return the minimum overlap required among the `sketch_size` smallest values of a pair's union.

        A matching pair falls below it with probability at most `miss_rate`.
        """
        k = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k + 1)
        )
        return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > self.miss_rate)


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingle set. A text shorter than a shingle has one shingle; a text without words has none."""
    words = Words(texts)
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, shingle_words).view(np.int64)
    return [
        (
            sorted_distinct(shingles[start : stop - shingle_words + 1])
            if stop - start >= shingle_words
            else _hash_sequence(hashes[start:stop])
        )
        for start, stop in words.ranges()
    ]


def _hash_sequence(hashes: np.ndarray) -> np.ndarray:
    return np.frombuffer(
        xxhash.xxh3_64_digest(hashes) if len(hashes) else b"", np.int64
    )


def sketch_texts(settings: SimilarityConfig, texts: list[bytes]) -> pa.StructArray:
    """Return the size, 128-bit fingerprint (null if empty) and sketch of each text's full shingle set."""
    sets = shingle_sets(texts, settings.shingle_words)
    return struct_array(
        n_shingles=[len(values) for values in sets],
        fingerprint=pa.array(
            [
                xxhash.xxh3_128_digest(values) if len(values) else None
                for values in sets
            ],
            pa.binary(),
        ),
        sketch=pa.array(
            [values[: settings.sketch_size] for values in sets], pa.list_(pa.int64())
        ),
    )


def packed_sets(settings: SimilarityConfig, texts: list[bytes]) -> pa.Array:
    return pa.array(
        [values.tobytes() for values in shingle_sets(texts, settings.shingle_words)],
        pa.binary(),
    )


def find_tile_edges(
    settings: SimilarityConfig, min_overlap: int, tile: pa.Table
) -> pa.Table:
    """Return edges between components that connect all similar documents across two blocks or within one.

    `tile` has the columns `component_id`, `block` and `shingles`. Documents that are already connected
    are not compared, so there are fewer edges than documents.
    """
    sets = [np.frombuffer(packed, np.int64) for packed in tile["shingles"].to_pylist()]
    sizes = np.array([len(values) for values in sets])
    components = tile["component_id"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    sketches = _SketchMatrix(sets, settings, min_overlap)

    block_rows = sorted(
        (np.flatnonzero(blocks == block) for block in set(blocks.tolist())), key=len
    )
    edges = []
    for i, probe in enumerate(block_rows[0]):
        candidates = block_rows[1] if len(block_rows) == 2 else block_rows[0][i + 1 :]
        min_sizes = np.minimum(sizes[candidates], sizes[probe])
        max_sizes = np.maximum(sizes[candidates], sizes[probe])
        candidates = candidates[
            (components[candidates] != components[probe])
            & (100 * min_sizes >= settings.percent * max_sizes)
        ]
        for candidate in sketches.likely_similar(probe, candidates):
            if components[candidate] != components[probe] and _is_similar(
                sets[probe], sets[candidate], settings.percent
            ):
                edges.append((components[probe], components[candidate]))
                components[components == components[candidate]] = components[probe]
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"left": left, "right": right})


def _is_similar(left: np.ndarray, right: np.ndarray, threshold_percent: int) -> bool:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= threshold_percent * (
        len(merged) - intersection_size
    )


class _SketchMatrix:
    """A tile's sketches as dictionary-encoded rows, so one can be compared against many with a table lookup."""

    def __init__(
        self, sets: list[np.ndarray], settings: SimilarityConfig, min_overlap: int
    ):
        self._settings = settings
        self._fewest_common = min_overlap
        k = settings.sketch_size
        self._lengths = np.array([min(len(values), k) for values in sets])
        distinct, codes = np.unique(
            np.concatenate([values[:k] for values in sets]), return_inverse=True
        )
        self._rows = np.full((len(sets), k), len(distinct))
        self._rows[np.arange(k) < self._lengths[:, None]] = codes
        self._rank_in_probe = np.zeros(len(distinct) + 1, np.int32)

    def likely_similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that overlap the probe enough within the k smallest values of the pair's union."""
        k = self._settings.sketch_size
        probe_codes = self._rows[probe, : self._lengths[probe]]
        self._rank_in_probe[probe_codes] = np.arange(1, len(probe_codes) + 1)
        ranks = self._rank_in_probe[self._rows[candidates]]
        self._rank_in_probe[probe_codes] = 0

        overlap = np.count_nonzero(ranks, axis=1)
        union_size = np.minimum(
            len(probe_codes) + self._lengths[candidates] - overlap, k
        )
        required_overlap = np.minimum(
            -(-self._settings.percent * union_size // 100), self._fewest_common
        )
        meets_threshold = overlap >= required_overlap
        candidates = candidates[meets_threshold]
        ranks = ranks[meets_threshold]
        required_overlap = required_overlap[meets_threshold]

        is_shared = ranks > 0
        rank_in_union = ranks + np.arange(1, k + 1) - np.cumsum(is_shared, axis=1)
        return candidates[
            np.count_nonzero(is_shared & (rank_in_union <= k), axis=1)
            >= required_overlap
        ]
