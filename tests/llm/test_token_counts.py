import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from linegauge.llm.segment_tree import (
    CHARS,
    TOKENS,
    Edit,
    SegmentTree,
    compute_leaf_counts,
    normalise_edits,
    recount_tokens,
    splice_text,
)
from linegauge.llm.token_counts import apply_edits, count_tokens, upsert_token_counts
from linegauge.llm.tokenizing import distribute_tokenizer
from linegauge.sources.scratch import materialize
from linegauge.sources.small import create_small_df
from tests.llm.corpus import make_documents_df, make_edge_case_rows

FRAGMENTS = st.lists(
    st.sampled_from([*" \n 'sa1.é🙂", " the", "  ", " word" * 20, " x" * 300]),
    max_size=12,
)


@pytest.fixture(scope="module")
def encoder(spark):
    return distribute_tokenizer(spark).start_encoder()


def make_edits_df(spark, rows):
    edits_df = create_small_df(
        spark, rows, "doc_id BIGINT, start INT, end INT, replacement STRING"
    )
    return edits_df.selectExpr("*", "1 AS tree")


@settings(max_examples=300, deadline=None)
@given(FRAGMENTS.map("".join), st.data())
def test_segment_tree_counts_stay_exact_after_repeated_edits(
    encoder, encode, text, data
):
    tree = SegmentTree.over(*compute_leaf_counts(encoder, [text.encode()]))
    for _ in range(3):
        edit_strategy = st.tuples(
            st.integers(0, len(text)),
            st.sampled_from([0, 1, 2, 90, 900]),
            FRAGMENTS.map("".join),
        )
        raw_edits = [
            Edit(start, start + length, replacement)
            for start, length, replacement in data.draw(
                st.lists(edit_strategy, max_size=4)
            )
        ]
        edits = normalise_edits(raw_edits, len(text))
        recount_tokens(tree, text, edits, encoder)
        text = splice_text(text, 0, len(text), edits)
        assert (tree.total(CHARS), tree.total(TOKENS)) == (len(text), len(encode(text)))


def test_apply_edits_retokenizes_only_surrounding_words(spark, encode):
    texts = {
        doc_id: text for doc_id, text in make_edge_case_rows() if doc_id is not None
    }
    documents_df = make_documents_df(spark, make_edge_case_rows())
    counts_df = materialize(count_tokens(documents_df), "counts")
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == {
        doc_id: len(encode(text)) for doc_id, text in texts.items()
    }

    valid_edits = [
        (0, 0, 0, "from null"),
        (3, 1, 99, None),
        (50, 90_000, 90_003, " é "),
        (51, 0, 2, "on"),
        (51, 0, 2, "on"),
    ]
    invalid_edits = [
        (51, 1, 3, "overlaps"),
        (4, 5, 2, "x"),
        (4, None, 2, "x"),
        (4, 999, 999, "x"),
    ]
    invalid_edits += [(77, 0, 0, ""), (None,) * 4]
    edited_df = materialize(
        apply_edits(
            counts_df, documents_df, make_edits_df(spark, valid_edits + invalid_edits)
        ),
        "edited",
    )
    expected = {
        0: "from null",
        3: "O",
        50: f"{texts[50][:90_000]} é {texts[50][90_003:]}",
        51: "onice",
    }
    actual = {
        row.doc_id: (row.text, row.n_tokens, row.n_edits) for row in edited_df.collect()
    }
    assert actual == {
        doc_id: (text, len(encode(text)), 1) for doc_id, text in expected.items()
    }
    assert edited_df.filter("doc_id = 50").first().encoded_chars < 400

    reedited_row = apply_edits(
        upsert_token_counts(counts_df, edited_df),
        edited_df,
        make_edits_df(spark, [(50, 0, 1000, "")]),
    ).first()
    assert reedited_row.n_tokens == len(encode(expected[50][1000:]))


def test_apply_edits_raises_on_stale_segment_tree(spark):
    counts_df = count_tokens(make_documents_df(spark, [(1, "as counted")]))
    with pytest.raises(PySparkException, match="has changed since"):
        apply_edits(
            counts_df,
            make_documents_df(spark, [(1, "as changed")]),
            make_edits_df(spark, [(1, 0, 0, "x")]),
        ).collect()


def test_empty_input_returns_no_counts(spark):
    documents_df = make_documents_df(spark, [])
    assert (
        apply_edits(
            count_tokens(documents_df),
            documents_df,
            make_edits_df(spark, [(1, 0, 0, "x")]),
        ).count()
        == 0
    )
