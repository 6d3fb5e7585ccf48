import random

import pytest

from linegauge.llm.contamination import ContaminationDetector
from linegauge.sources.small import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    make_text,
    split_words,
    words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id BIGINT, text STRING")


def reference_contamination(text: str | None, items: list, ngram_size: int) -> tuple:
    tokens = split_words(text, WORD_PATTERN)
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        item_tokens = split_words(item_text, WORD_PATTERN)
        size = min(ngram_size, len(item_tokens))
        ngrams = {
            tuple(item_tokens[pos : pos + size])
            for pos in range(len(item_tokens) - size + 1)
        } - {()}
        for pos in range(len(tokens)):
            if tuple(tokens[pos : pos + size]) in ngrams:
                hits.update(range(pos, pos + size))
                item_ids.add(item_id)
    return (
        len(tokens),
        len(hits),
        sorted(map(str, item_ids - {None})),
        0 < len(hits) and 20 * len(hits) >= len(tokens),
    )


@pytest.mark.parametrize(
    "automaton_bytes", [1000, 100], ids=["one automaton", "in blocks"]
)
def test_report_matches_brute_force_ngram_search(spark, automaton_bytes):
    rng = random.Random(5)

    def make_random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "ab", "é", "É", "7"]) + rng.choice(" _,\n")
            for _ in range(num_words)
        )

    items = [(n, make_random_text(n + 2)) for n in range(12)]
    items += [(20, None), (21, "?!"), (None, "one"), (2, "twice"), (2, "twice")]
    rows = make_edge_case_rows() + [
        (n, make_random_text(rng.randrange(60))) for n in range(100, 300)
    ]
    detector = ContaminationDetector(
        make_benchmark_df(spark, items), window_words=4, automaton_bytes=automaton_bytes
    )
    actual = map(
        tuple, detector.report(make_documents_df(spark, rows)).drop("spans").collect()
    )
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *reference_contamination(text, items, 4)) for doc_id, text in rows),
        key=repr,
    )


@pytest.mark.parametrize("width", [1, 2, 12, 13])
def test_report_matches_reference_for_excerpts_at_every_offset(spark, width):
    item_words = words("item", 31)
    items = [
        (0, " ".join(item_words)),
        (1, " ".join(item_words[7:14])),
        (2, " ".join(item_words[3:16])),
    ]
    excerpts = [
        item_words[start : start + size]
        for start in range(31)
        for size in (1, 7, 11, 12, 13, 14, 20)
    ]
    rows = list(
        enumerate(
            f"{pad} {' '.join(excerpt)} {pad}"
            for excerpt in excerpts
            for pad in ("", "x y")
        )
    )
    report_df = ContaminationDetector(
        make_benchmark_df(spark, items), window_words=width
    ).report(make_documents_df(spark, rows))
    assert sorted(report_df.drop("spans").collect()) == [
        (doc_id, *reference_contamination(text, items, width)) for doc_id, text in rows
    ]


def test_spans_index_original_text_for_question_and_answer_columns(spark):
    items = [("q1", "Who's né here?", "No one")]
    benchmark_df = create_small_df(
        spark, items, "item_id STRING, question STRING, answer STRING"
    )
    text = "🙂 été:  WHO 's\nné -- here!  And no-one else; casino one."
    detector = ContaminationDetector(benchmark_df, text_columns=["question", "answer"])
    (row,) = detector.report(make_documents_df(spark, [(1, text)])).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHO 's\nné -- here",
        "no-one",
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    documents_df = make_documents_df(
        spark,
        [(1, f"leak {make_text(1, 19)}"), (2, f"leak {make_text(2, 20)}"), (3, None)],
    )
    clean_df = ContaminationDetector(
        make_benchmark_df(spark, [(0, "leak")])
    ).drop_contaminated(documents_df)
    assert clean_df.collect() == documents_df.filter("doc_id > 1").collect()
    assert (
        get_executed_plan(clean_df).count("ArrowEvalPython"),
        get_executed_plan(clean_df).count("Exchange"),
    ) == (1, 0)


def test_empty_tables(spark):
    assert (
        ContaminationDetector(make_benchmark_df(spark, []))
        .drop_contaminated(make_documents_df(spark, [(1, "a")]))
        .count()
        == 1
    )
    assert (
        ContaminationDetector(make_benchmark_df(spark, [(0, "a")]))
        .report(make_documents_df(spark, []))
        .count()
        == 0
    )
