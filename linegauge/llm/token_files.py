"""Read and write a tokenized corpus as flat binary files that a training loop can memory-map.

A corpus folder contains three files per shard, all little-endian and headerless:

    <shard>.tokens    uint16 or uint32: the concatenated token ids of the shard's documents
    <shard>.offsets   uint64: each document's start offset in tokens, then the total token count
    <shard>.doc_ids   int64: the id of each document

The Parquet table `manifest` lists the shards in order with `base`, the total token count of all
preceding shards. Each task attempt writes under a unique name and the manifest is committed last,
so a failed or retried task at worst leaves orphan files that are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linegauge.llm.batches import iter_document_batches, slice_by_size, text_bytes
from linegauge.llm.documents import select_id_and_text
from linegauge.llm.tokenizing import (
    ENCODING_BYTES,
    SharedTokenizer,
    distribute_tokenizer,
)
from linegauge.sources.files import qualify_path

_SHARD_SCHEMA = (
    "shard STRING, position INT, id_bytes INT, n_documents BIGINT, n_tokens BIGINT"
)
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
_NULL_DOC_ID = np.iinfo(np.int64).min
_READ_BATCH_TOKENS = 1 << 20


def write_token_files(
    documents: DataFrame, folder: str, *, end_id: int, tokenizer_path: str | None = None
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids in ascending `doc_id` order.

    Token ids use two bytes if the vocabulary fits, otherwise four. The write fails if the folder already
    has a manifest. A null or empty text is written as just `end_id`. Rows with duplicate ids are all
    written, ordered by text. Null ids sort first and are stored as the minimum int64 value. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    write_partition = partial(
        _write_shard,
        qualify_path(spark, folder),
        distribute_tokenizer(spark, tokenizer_path),
        end_id,
    )
    shards = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", text_bytes().alias("text"))
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    # There is only one row per task, so it is safe to compute the prefix sums in a single window partition.
    preceding_shards = (
        Window.partitionBy("id_bytes")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shards.withColumn(
        "base", F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, base BIGINT").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    `token_ids` holds little-endian uint32 values, regardless of the width on disk.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = read_manifest(spark, folder).repartitionById(n_partitions, "position")
    return shards.mapInArrow(
        partial(_read_shards, qualify_path(spark, folder)), _DOCUMENT_SCHEMA
    )


def _write_shard(
    folder: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_batches = iter_document_batches(batches, ENCODING_BYTES)
    first_batch = next(doc_batches, None)
    if first_batch is None:
        return
    encoder = tokenizer.start_encoder()
    id_bytes = 2 if max(tokenizer.greatest_id, end_id) < 1 << 16 else 4
    partition_id = TaskContext.get().partitionId()
    shard = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(root)

    n_documents = n_tokens = 0
    with (
        fs.open_output_stream(f"{root}/{shard}.tokens") as token_file,
        fs.open_output_stream(f"{root}/{shard}.offsets") as offset_file,
        fs.open_output_stream(f"{root}/{shard}.doc_ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for doc_ids, texts in chain([first_batch], doc_batches):
            token_ids, bounds = encoder.encode(texts).with_end_id(end_id)
            token_file.write(token_ids.astype(f"<u{id_bytes}"))
            offset_file.write((n_tokens + bounds[1:]).astype("<u8"))
            doc_id_file.write(doc_ids.fill_null(_NULL_DOC_ID).to_numpy().astype("<i8"))
            n_documents += len(texts)
            n_tokens += len(token_ids)
    yield pa.record_batch(
        {
            "shard": [shard],
            "position": np.int32([partition_id]),
            "id_bytes": np.int32([id_bytes]),
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_shards(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    # Object stores do not support memory mapping, so use range reads for them instead.
    open_file = (
        pa.memory_map
        if isinstance(fs, pyarrow.fs.LocalFileSystem)
        else fs.open_input_file
    )
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        path = f"{root}/{shard['shard']}"
        id_bytes = shard["id_bytes"]
        with (
            open_file(f"{path}.tokens") as token_file,
            open_file(f"{path}.offsets") as offset_file,
            open_file(f"{path}.doc_ids") as doc_id_file,
        ):
            offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
            doc_ids = np.frombuffer(doc_id_file.read_buffer(), "<i8")
            actual_sizes = (len(doc_ids), len(offsets) - 1, token_file.size())
            if actual_sizes != (
                shard["n_documents"],
                shard["n_documents"],
                shard["n_tokens"] * id_bytes,
            ):
                raise OSError(
                    f"{path} does not have the size that the manifest records"
                )
            lengths = np.diff(offsets)
            for doc_slice in slice_by_size(lengths, _READ_BATCH_TOKENS):
                bounds = offsets[doc_slice.start : doc_slice.stop + 1]
                token_file.seek(bounds[0] * id_bytes)
                token_ids = np.frombuffer(
                    token_file.read_buffer((bounds[-1] - bounds[0]) * id_bytes),
                    f"<u{id_bytes}",
                )
                buffers = [
                    None,
                    pa.py_buffer(np.int32(4 * (bounds - bounds[0]))),
                    pa.py_buffer(token_ids.astype("<u4")),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_ids[doc_slice], mask=doc_ids[doc_slice] == _NULL_DOC_ID
                        ),
                        "start": shard["base"] + bounds[:-1],
                        "n_tokens": lengths[doc_slice],
                        "token_ids": pa.Array.from_buffers(
                            pa.binary(), len(bounds) - 1, buffers
                        ),
                    }
                )
