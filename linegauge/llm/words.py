"""Vectorized word splitting and hashing for a batch of UTF-8 texts within a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

_SPACE = ord(" ")
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_SPLIT_TABLE = _build_translation_table(b"\t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class Words:
    """The lowercased words of a batch of texts.

    `data` holds the normalized texts, joined and padded with spaces; text `i` starts at `origins[i]`.
    Word `j` is `data[starts[j]:ends[j]]`, and text `i` contains words `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = WHITESPACE_SPLIT_TABLE
    ):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._inside = np.frombuffer(self.data, np.uint8) != _SPACE
        edges = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.origins)

    def ranges(self) -> Iterator[tuple[int, int]]:
        """Return the half-open range of word indices for each text."""
        return zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist())

    def single_spaced(self) -> bytes:
        """Return all words joined by single spaces, with one leading and one trailing space."""
        keep_mask = self._inside.copy()
        keep_mask[1:] |= self._inside[:-1]
        keep_mask[0] = True
        return np.frombuffer(self.data, np.uint8)[keep_mask].tobytes()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of hashes."""
    return mix64(first * _GOLDEN_GAMMA + second)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every window of `window_size` consecutive hashes by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more half-open spans into sorted, disjoint spans."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def to_code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
