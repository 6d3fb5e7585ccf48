import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from linegauge.llm.packing import PackingConfig, pack_sequences, explode_sequence_chunks
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    make_text,
    token_ids,
)


@pytest.fixture(scope="module")
def rows() -> list:
    rng = random.Random(1)
    return [
        (doc_id, make_text(doc_id, int(rng.lognormvariate(4.5, 1))))
        for doc_id in range(100, 700)
    ]


def test_size_classes_have_fixed_chunk_count_and_low_padding(spark, rows):
    packed_df = pack_sequences(make_documents_df(spark, rows), end_id=0)
    sequences = packed_df.collect()
    assert "Exchange" not in get_executed_plan(packed_df)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        lengths = [chunk.length for chunk in sequence.pieces]
        assert [chunk.offset for chunk in sequence.pieces] == [0, *accumulate(lengths)][
            :-1
        ]
        assert len(token_ids(sequence.token_ids)) == sum(lengths) <= 1024
        if sequence.size_class not in (None, PackingConfig.classes):
            assert [1024 // length for length in lengths] == [
                sequence.size_class
            ] * sequence.size_class
    assert sum(
        len(sequence.token_ids) / 4 for sequence in sequences
    ) > 0.97 * 1024 * len(sequences)


def test_every_token_appears_in_exactly_one_chunk(spark, rows, encode):
    input_rows = make_edge_case_rows() + rows[:50]
    actual = defaultdict(Counter)
    for chunk in explode_sequence_chunks(
        pack_sequences(make_documents_df(spark, input_rows), end_id=0)
    ).collect():
        assert chunk.ids_crc32 == zlib.crc32(chunk.token_ids)
        actual[chunk.doc_id, chunk.doc_tokens].update(
            enumerate(token_ids(chunk.token_ids), chunk.start)
        )
    expected = defaultdict(Counter)
    for doc_id, text in input_rows:
        expected[doc_id, len(encode(text)) + 1].update(enumerate([*encode(text), 0]))
    assert actual == expected


def test_documents_are_split_only_when_capacity_or_max_slack_is_exceeded():
    splits = {
        length: list(PackingConfig().cut(length))
        for length in (1, 700, 1008, 1024, 1025, 2500)
    }
    assert splits == {
        1: [1],
        700: [512, 188],
        1008: [1008],
        1024: [1024],
        1025: [1024, 1],
        2500: [1024, 1024, 341, 111],
    }
    assert list(PackingConfig(max_slack=1024).cut(1724)) == [1024, 700]
    with pytest.raises(ValueError, match="not a possible"):
        PackingConfig(capacity=0)


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(make_documents_df(spark, []), end_id=0).count() == 0
