import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from linegauge.llm import tokenizing
from linegauge.llm.token_files import read_manifest, read_token_files, write_token_files
from linegauge.llm.tokenizing import distribute_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_text,
    token_ids,
)

TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85     　aZ9.'é🙂", "  ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(spark):
    return distribute_tokenizer(spark).start_encoder()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=4
    )
)
def test_segmented_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts]).with_end_id(7)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*encode(text), 7] for text in texts
    ]


def test_encoding_is_correct_when_word_cache_overflows(spark, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 40_000)
    encoder = distribute_tokenizer(spark).start_encoder()
    for seed in (0, 1, 2, 1, 0):
        text = f"{make_text(seed, 500)}  {make_text('shared', 50)} "
        assert encoder.encode([text.encode()]).ids.tolist() == encode(text)


def test_tokenizer_with_normalizer_encodes_full_texts(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    ids, _ = (
        distribute_tokenizer(spark, path)
        .start_encoder()
        .encode([text.encode() for text in texts])
        .with_end_id(0)
    )
    assert ids.tolist() == [
        token for encoding in expected for token in (*encoding.ids, 0)
    ]


@pytest.mark.parametrize(("end_id", "dtype"), [(0, "<u2"), (70_000, "<u4")])
def test_shards_store_all_token_ids_in_document_order(
    spark, folder, encode, end_id, dtype
):
    rows = (
        make_edge_case_rows()
        + [(1000 - i, make_text(i, i)) for i in range(80)]
        + [(-5, "b"), (-5, "a")]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        make_documents_df(spark, rows), f"{folder}/a corpus", end_id=end_id
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Simulate an orphaned shard left by a task whose executor was lost.
    Path(folder, "a corpus", "shard-000000-lost.tokens").write_bytes(b"\1\2\3")

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    expected = [[*encode(text), end_id] for _, text in rows]
    shards = read_manifest(spark, f"{folder}/a corpus").orderBy("position").collect()
    shard_arrays = [
        np.memmap(f"{folder}/a corpus/{shard.shard}.tokens", dtype, "r")
        for shard in shards
    ]
    assert len(shards) > 1
    assert np.concatenate(shard_arrays).tolist() == [
        token for ids in expected for token in ids
    ]

    stored_rows = (
        read_token_files(spark, f"{folder}/a corpus").orderBy("start").collect()
    )
    assert [(row.doc_id, token_ids(row.token_ids)) for row in stored_rows] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, expected))
    ).tolist()


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, folder):
    write_token_files(make_documents_df(spark, []), folder, end_id=0)
    assert read_token_files(spark, folder).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents_df(spark, [(1, "text")]), folder, end_id=0)


def test_read_raises_on_truncated_shard(spark, folder):
    write_token_files(make_documents_df(spark, [(1, "some text")]), folder, end_id=0)
    (shard_path,) = Path(folder).glob("*.tokens")
    # Truncate the shard to simulate corruption.
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(PythonException, match="size that the manifest records"):
        read_token_files(spark, folder).collect()
