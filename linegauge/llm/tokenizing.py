"""Encode texts with the `tokenizers` library, deduplicating words so that each is tokenized only once."""

import ctypes
import json
import os
import sys
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Use larger batches than usual, since a word that repeats within a batch is looked up only once.
ENCODING_BYTES = 4 << 20
_REMEMBERED_BYTES = 16 << 20
_SEGMENTS_PER_CALL = 128

# Lookup table of the possible next-to-last UTF-8 bytes of a non-ASCII whitespace character.
_WIDE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class EncodedBatch(NamedTuple):
    """Encoded texts split into segments: spans of whole pre-tokens that encode identically alone and in context."""

    ids: np.ndarray
    id_bounds: np.ndarray
    byte_bounds: np.ndarray
    first_segments: np.ndarray

    def with_end_id(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with `end_id` appended to each text, and the offsets of the text boundaries."""
        bounds = self.id_bounds[self.first_segments]
        return np.insert(self.ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


class Encoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)` without truncation or padding.

    Byte-level BPE never merges across the start of whitespace, so texts are split there. The first
    segments seen are cached, which in practice covers the frequent ones. For any other kind of
    tokenizer, `token_bytes` is None and each text is encoded as a single segment.
    """

    def __init__(self, tokenizer_json: str, token_bytes: np.ndarray | None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = token_bytes
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def __del__(self):
        """Release memory to the OS, since Spark reuses the Python worker for later jobs."""
        vars(self).clear()
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = True
        byte_bounds = np.flatnonzero(is_boundary)

        # Arrow's default pool would retain several times the size of these arrays, which NumPy could not reuse.
        pool = pa.system_memory_pool()
        n_cached = len(self._known)
        concat = partial(pa.concat_arrays, memory_pool=pool)
        # Dictionary indices follow order of first appearance, so cached segments keep their indices.
        dict_array = pc.dictionary_encode(
            concat([self._known, _to_binary_array(data, byte_bounds)]), memory_pool=pool
        )
        distinct_ids = concat(
            [self._known_ids, self._encode_segments(dict_array.dictionary[n_cached:])]
        )
        if dict_array.dictionary.nbytes + distinct_ids.nbytes <= _REMEMBERED_BYTES:
            self._known, self._known_ids = dict_array.dictionary, distinct_ids

        _, offsets, values = pc.take(
            distinct_ids, dict_array.indices[n_cached:], memory_pool=pool
        ).buffers()
        id_bounds = np.frombuffer(offsets, np.int64, len(byte_bounds)) >> 2
        ids = np.frombuffer(values, "<u4", id_bounds[-1])
        return EncodedBatch(
            ids, id_bounds, byte_bounds, np.searchsorted(byte_bounds, text_offsets)
        )

    def _cuts(self, data: bytes) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            is_boundary[_find_whitespace_starts(np.frombuffer(data, np.uint8))] = True
        return is_boundary

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids, batching tokenizer calls where concatenation preserves segment boundaries."""
        data = b"".join(segments.to_numpy(zero_copy_only=False))
        bounds = np.cumulative_sum(
            pc.binary_length(segments).to_numpy(), include_initial=True
        )
        is_chunk_start = ~self._cuts(data)[bounds]
        is_chunk_start[::_SEGMENTS_PER_CALL] = True
        encoded_chunks = [
            self._encode_text(data[start:end])
            for start, end in pairwise(bounds[is_chunk_start].tolist())
        ]
        packed_ids = b"".join(encoded_chunks)
        if self._token_bytes is None:
            return _to_binary_array(
                packed_ids, np.cumsum([0, *map(len, encoded_chunks)])
            )
        token_ends = np.cumsum(self._token_bytes[np.frombuffer(packed_ids, "<u4")])
        return _to_binary_array(
            packed_ids, 4 * np.searchsorted(token_ends, bounds, "right")
        )

    def _encode_text(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4").tobytes()


def _to_binary_array(data: bytes, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def _find_whitespace_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and line feeds that are guaranteed to follow a non-whitespace character."""
    candidates = np.flatnonzero(
        ((data[2:] == 0x20) | (data[2:] == 0x0A)) & (data[1:-1] > 0x20)
    )
    return candidates[~_WIDE_SPACE_BYTES[data[candidates]]] + 2


def _can_split_at_whitespace(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in settings["added_tokens"]
        )
    )


def _token_bytes(settings: dict, max_token_id: int) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless the tokenizer is lossless and safe to split at whitespace."""
    model = settings["model"]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    if not _can_split_at_whitespace(settings) or "merges" not in model or has_affixes:
        return None
    if not model["vocab"].keys() >= set(ByteLevel.alphabet()):
        return None
    lengths = np.zeros(max_token_id + 1, np.int32)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    for token in settings["added_tokens"]:
        lengths[token["id"]] = len(token["content"].encode())
    return lengths


class SharedTokenizer(NamedTuple):
    start_encoder: Callable[[], Encoder]
    greatest_id: int


def distribute_tokenizer(
    spark: SparkSession, path: str | None = None
) -> SharedTokenizer:
    """Broadcast a tokenizer file to the executors. Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    max_token_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())
    broadcast = spark.sparkContext.broadcast(
        (tokenizer_json, _token_bytes(json.loads(tokenizer_json), max_token_id))
    )
    return SharedTokenizer(lambda: Encoder(*broadcast.value), max_token_id)
