"""Tests for the built-in corpus reports and the corpus pipeline, at the smallest scale factor."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from linegauge.llm import definitions, documents, queries
from linegauge.llm.documents import read_corpus_table
from linegauge.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, tables) -> dict[int, str]:
    return dict(
        sorted(
            read_corpus_table(spark, tables, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )


@pytest.mark.parametrize("name", ["exact_copies", "benchmark_overlap", "near_copies"])
def test_report_matches_sql_definition(spark, tables, name):
    assert_same_rows(
        getattr(queries, name)(spark, tables),
        run_sql(getattr(definitions, name.upper()), tables),
    )


def test_token_file_index_has_correct_offsets_and_checksums(
    spark, tables, texts, encode
):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.token_file_index(spark, tables).collect()) == expected


def test_redacted_token_counts_match_full_retokenization(spark, tables, texts, encode):
    expected = {}
    for row in queries.secret_spans(spark, tables).collect():
        spans = sorted(
            tuple(map(int, span.split(":")[1:]))
            for span in row.spans.split(",")
            if span
        )
        assert len(spans) == row.n_assign + row.n_access + row.n_hex + row.n_novel
        text, redacted, cursor = texts[row.doc_id], "", 0
        for start, end in spans:
            if start >= cursor:
                redacted = redacted + text[cursor:start] + queries.REDACTION
                cursor = end
        expected[row.doc_id] = len(encode(text)), len(encode(redacted + text[cursor:]))
    counts = queries.count_redacted_tokens(spark, tables).collect()
    assert {
        row.doc_id: (row.n_tokens, row.n_tokens_redacted) for row in counts
    } == expected
    assert any(row.n_edits for row in counts)


def test_quality_scores_predict_held_out_labels(spark, data_dir):
    labels_df = read_corpus_table(spark, data_dir, "labels")
    held_out_pdf = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9


def test_each_stage_drops_expected_documents(spark, tables, texts, encode, monkeypatch):
    # Disable broadcasting so the joins use the same strategy as on a large corpus.
    monkeypatch.setattr(documents, "BROADCAST_ROWS", -1)
    labels_df = read_corpus_table(spark, tables, "labels").where("quality = 1")
    clean_df = queries.benchmark_overlap(spark, tables).where(
        "n_hit = 0 AND n_words BETWEEN 150 AND 400"
    )
    text_a, text_b, text_c = (
        texts[row.doc_id]
        for row in clean_df.join(labels_df, "doc_id").orderBy("doc_id").head(3)
    )
    benchmark_text = " ".join(
        row.text for row in read_corpus_table(spark, tables, "benchmark").head(2)
    )
    # Deliberately bad test data: low-quality text, an exact duplicate, a near-duplicate and benchmark contamination.
    rows = enumerate(
        [
            text_a.replace(" ", "$$$ "),
            text_a,
            text_a,
            text_b,
            f"{text_b} Ende.",
            f"{text_c} {benchmark_text}",
        ]
    )
    documents_df, doc_ids_by_stage = make_documents_df(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, tables), name)
        doc_ids_by_stage.append(sorted({row.doc_id for row in documents_df.collect()}))
    assert doc_ids_by_stage == [
        [1, 2, 3, 4, 5],
        [2, 3, 4, 5],
        [2, 3, 5],
        [2, 3],
        [2, 3],
    ]
    assert dict(documents_df.groupBy("doc_id").sum("length").collect()) == {
        2: len(encode(text_a)) + 1,
        3: len(encode(text_b)) + 1,
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality", None),
        ("exact_dedup", [0, 51]),
        ("near_dedup", [51]),
        ("decontamination", []),
    ],
)
def test_filter_stage_returns_unmodified_rows_for_edge_case_and_empty_input(
    spark, tables, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    documents_df = make_documents_df(spark, make_edge_case_rows())
    filtered_df = stage(spark, documents_df, tables)
    input_rows = Counter(documents_df.collect())
    output_rows = Counter(filtered_df.collect())
    assert filtered_df.columns == documents_df.columns
    assert output_rows <= input_rows
    assert (
        dropped is None
        or sorted(row.doc_id for row in (input_rows - output_rows).elements())
        == dropped
    )
    assert stage(spark, make_documents_df(spark, []), tables).count() == 0
