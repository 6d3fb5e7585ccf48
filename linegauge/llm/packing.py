"""Harmonic bin packing of documents into training sequences.

A chunk belongs to size class j if exactly j chunks of its length fit in a sequence, and a sequence of
that class is closed as soon as it holds j chunks. Chunks are never compared with each other, so each
task packs its own partition in one pass, with one open sequence per class and no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linegauge.llm.batches import iter_document_batches, text_bytes
from linegauge.llm.documents import select_id_and_text
from linegauge.llm.tokenizing import ENCODING_BYTES, Encoder, distribute_tokenizer

_CHUNK_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_CHUNK_TYPE),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. `classes` is the last size class, which also takes all shorter chunks, as many as fit.

    A chunk that would leave more than `max_slack` tokens of its slot unused is split so that its first part
    fills a slot of the next class. With `max_slack >= capacity`, only documents longer than `capacity` are
    split, at the cost of about a fifth of the other slots being padding.
    """

    capacity: int = 1024
    classes: int = 16
    max_slack: int = 16

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1 or self.max_slack < 0:
            raise ValueError(f"not a possible packing: {self}")

    def size_class(self, length: int) -> int:
        return min(self.capacity // length, self.classes)

    def cut(self, length: int) -> Iterator[int]:
        """Yield the chunk lengths for a document of `length` tokens."""
        while length:
            chunk_length = min(length, self.capacity)
            size_class = self.size_class(chunk_length)
            if (
                size_class < self.classes
                and self.capacity // size_class - chunk_length > self.max_slack
            ):
                chunk_length = self.capacity // (size_class + 1)
            yield chunk_length
            length -= chunk_length


def pack_sequences(
    documents: DataFrame,
    *,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text without truncation, append `end_id`, and pack every token into exactly one sequence.

    Returns one row per sequence: `sequence_id` (unique but not consecutive), `size_class` (null for the few
    built from a task's remaining chunks), `token_ids` (little-endian uint32, unpadded) and `pieces`, which
    lists each chunk's `doc_id`, `start` in its document, `length`, `doc_tokens` and `offset` in the sequence.
    Task retries are deterministic provided rows arrive in the same order, as they do when read from files.

    A null or empty text produces only `end_id`. Duplicate rows and rows with a null id are also packed.
    Empty input returns an empty result. Other columns are ignored.
    """
    start_encoder = distribute_tokenizer(
        documents.sparkSession, tokenizer_path
    ).start_encoder
    texts = select_id_and_text(documents).select("doc_id", text_bytes().alias("text"))
    return texts.mapInArrow(
        partial(_pack_partition, start_encoder, end_id, packing),
        from_arrow_schema(_SEQUENCE_SCHEMA),
    )


def explode_sequence_chunks(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk, with its slice of the sequence's `token_ids` and their checksum, `ids_crc32`."""
    chunks_with_tokens = F.transform(
        "pieces",
        lambda chunk: chunk.withField(
            "token_ids",
            F.substring("token_ids", 4 * chunk.offset + 1, 4 * chunk.length),
        ),
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return sequences.select(
        "sequence_id", "size_class", F.inline(chunks_with_tokens)
    ).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "token_ids",
    )


class _Chunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


_PackedSequence = tuple[int | None, list[_Chunk]]


class _SequencePacker:
    def __init__(self, packing: PackingConfig):
        self._packing = packing
        self._pieces: dict[int, list[_Chunk]] = {}
        self._used: dict[int, int] = {}

    def add(self, chunk: _Chunk) -> Iterator[_PackedSequence]:
        size_class = self._packing.size_class(chunk.length)
        if self._used.get(size_class, 0) + chunk.length > self._packing.capacity:
            yield self._close(size_class)
        self._pieces.setdefault(size_class, []).append(chunk)
        self._used[size_class] = self._used.get(size_class, 0) + chunk.length
        if len(self._pieces[size_class]) == size_class < self._packing.classes:
            yield self._close(size_class)

    def _close(self, size_class: int) -> _PackedSequence:
        del self._used[size_class]
        return size_class, self._pieces.pop(size_class)

    def leftovers(self) -> Iterator[_PackedSequence]:
        """Pack the remaining chunks from all open size classes together using first-fit decreasing."""
        pending = sorted(
            (chunk for chunks in self._pieces.values() for chunk in chunks),
            key=lambda chunk: -chunk.length,
        )
        while pending:
            remaining_capacity = self._packing.capacity
            packed = []
            deferred = []
            for chunk in pending:
                if chunk.length <= remaining_capacity:
                    packed.append(chunk)
                    remaining_capacity -= chunk.length
                else:
                    deferred.append(chunk)
            yield None, packed
            pending = deferred


def _pack_partition(
    start_encoder: Callable[[], Encoder],
    end_id: int,
    packing: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = start_encoder()
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    packer = _SequencePacker(packing)
    for doc_ids, texts in iter_document_batches(batches, ENCODING_BYTES):
        token_ids, bounds = encoder.encode(texts).with_end_id(end_id)
        sequences = []
        for doc_id, doc_start, doc_end in zip(
            doc_ids.to_pylist(), bounds.tolist(), bounds[1:].tolist()
        ):
            offset = doc_start
            for length in packing.cut(doc_end - doc_start):
                chunk = _Chunk(
                    doc_id,
                    offset - doc_start,
                    length,
                    doc_end - doc_start,
                    token_ids[offset : offset + length].tobytes(),
                )
                sequences += packer.add(chunk)
                offset += length
        yield _build_sequence_batch(sequences, sequence_ids)
    yield _build_sequence_batch(list(packer.leftovers()), sequence_ids)


def _build_sequence_batch(
    sequences: list[_PackedSequence], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    def build_chunk_metadata(chunks: list[_Chunk]) -> list[tuple]:
        offsets = accumulate((chunk.length for chunk in chunks), initial=0)
        return [
            (chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, offset)
            for chunk, offset in zip(chunks, offsets)
        ]

    columns = {
        "sequence_id": [next(sequence_ids) for _ in sequences],
        "size_class": [size_class for size_class, _ in sequences],
        "token_ids": [
            b"".join(chunk.token_ids for chunk in chunks) for _, chunks in sequences
        ],
        "pieces": [build_chunk_metadata(chunks) for _, chunks in sequences],
    }
    return pa.record_batch(columns, schema=_SEQUENCE_SCHEMA)
