import random
from collections import defaultdict
from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linegauge.llm import cell_buckets, passage_checks, passage_tiles, passages
from linegauge.llm.compact_windows import (
    PassageMatchConfig,
    compact_windows,
    signature_cells,
)
from linegauge.llm.passages import find_repeated_passages, remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_text,
    split_words,
    words,
)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=40), st.integers(1, 8))
def test_each_eligible_subsequence_maps_to_one_window_centred_on_its_min_hash(
    values, min_length
):
    hashes = np.array(values, np.uint64) << np.uint64(40)
    windows = list(
        zip(
            *compact_windows(
                hashes, np.array([0]), np.array([len(values) - 1]), min_length
            )
        )
    )
    for first in range(len(values)):
        for last in range(first + min_length - 1, len(values)):
            (centre,) = [
                centre
                for left, centre, right in windows
                if left <= first <= centre <= last <= right
            ]
            assert values[centre] == min(values[first : last + 1])


def test_exact_repeats_match_brute_force_window_search(spark):
    """Documents are overlapping excerpts of a few sources, so a signature's first document often lacks a full match."""
    rng = random.Random(4)
    sources = [
        words(0, 150),
        words(1, 150),
        words(2, 7) * 20,
        words(3, 23) * 7,
        ["same"] * 150,
    ]

    def sample_excerpt() -> str:
        start = rng.randrange(100)
        return " ".join(rng.choice(sources)[start : start + rng.randrange(10, 50)])

    rows = [
        (n, f" own{n} ".join(sample_excerpt() for _ in range(3))) for n in range(150)
    ]
    first_doc_by_ngram = {}
    expected = defaultdict(set)
    for doc_id, text in rows:
        tokens = split_words(text)
        for start in range(len(tokens) - 19):
            if (
                first_doc_by_ngram.setdefault(tuple(tokens[start : start + 20]), doc_id)
                < doc_id
            ):
                expected[doc_id].update(range(start, start + 20))

    covered, texts = defaultdict(set), dict(rows)
    for passage in find_repeated_passages(
        make_documents_df(spark, rows), PassageMatchConfig(min_words=20, percent=100)
    ).collect():
        assert passage.source_id < passage.doc_id
        covered[passage.doc_id].update(range(passage.start, passage.end))
    for doc_id, text in texts.items():
        assert covered[doc_id] >= expected[doc_id]
        # Windows of text with a short period have identical shingle sets even when they are misaligned.
        assert {
            split_words(text)[pos] for pos in covered[doc_id] - expected[doc_id]
        } <= set(sources[2])


def test_removes_later_occurrences_and_preserves_remaining_text(spark):
    passage = words("passage", 200)
    # Windows spanning one changed or inserted word share 41 of 51 shingles; with two new words, only 40 of 52.
    altered = [*passage[:60], "changed", *passage[61:130], "inserted", *passage[130:]]
    rewritten = [*passage[:100], "two", "words", *passage[101:]]
    prefix = make_text("before", 70)
    suffix = make_text("after", 30)
    rows = [
        *make_edge_case_rows(),
        (100, f"{make_text(100, 20)} {' '.join(passage)}"),
        (
            101,
            f"{prefix}\n{' '.join(passage[40:90]).upper().replace('É', 'é')}\n\n{suffix}",
        ),
        (102, f"Start {' '.join(altered)} end."),
        (103, f"{make_text(103, 60)} {' '.join(passage[:49])} {make_text(104, 60)}"),
        (104, " ".join(rewritten)),
        (105, f"{make_text(105, 80)} " * 3),
        (106, make_text("long", 30_000)),
        (106, "a lesser text under the same id"),
    ]
    expected = {doc_id: (text, 0, 0, []) for doc_id, text in rows if doc_id is not None}
    expected[101] = (f"{prefix}\n{suffix}", 1, 50, [100])
    expected[102] = ("Start end.", 1, 201, [100])
    expected[104] = ("two words ", 2, 199, [100])
    expected[106] = ("", 1, 30_000, [50])
    cleaned_rows = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert len(cleaned_rows) == len(expected)
    assert {row.doc_id: tuple(row[1:]) for row in cleaned_rows} == expected


@pytest.mark.parametrize("size", [50, 80])
def test_recall_is_high_for_passages_with_one_changed_word(spark, size):
    rows = []
    for doc_id in range(200):
        passage = words(doc_id, size)
        rows.append((doc_id, " ".join(passage)))
        rows.append(
            (1000 + doc_id, " ".join([*passage[:40], "changed", *passage[41:]]))
        )
    matches = find_repeated_passages(make_documents_df(spark, rows)).collect()
    assert all(
        row.source_id == row.doc_id - 1000 and 0.8 <= row.similarity < 1
        for row in matches
    )
    assert len({row.doc_id for row in matches}) >= 199


@pytest.mark.parametrize(
    ("percent", "miss_rate"), [(80, 0.001), (60, 0.001), (90, 1e-6), (100, 0.001)]
)
def test_band_count_is_minimal_for_target_miss_rate(percent, miss_rate):
    config = PassageMatchConfig(percent=percent, miss_rate=miss_rate)
    band_miss_prob = 1 - (percent / 100) ** config.band_hashes
    assert (
        band_miss_prob**config.bands <= miss_rate < band_miss_prob ** (config.bands - 1)
    )


def make_shingles(tokens: list[str]) -> list[tuple[str, ...]]:
    return [tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)]


def jaccard(left_tokens: list[str], right_tokens: list[str]) -> float:
    left = set(make_shingles(left_tokens))
    right = set(make_shingles(right_tokens))
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("block_shingles", [100, 500_000])
def test_chained_near_duplicates_match_all_pairs_comparison(
    spark, monkeypatch, block_shingles
):
    """Each copy changes one more word, so it matches its predecessor rather than the original."""
    monkeypatch.setattr("linegauge.llm.passages._BLOCK_SHINGLES", block_shingles)
    rows, expected = [], defaultdict(set)
    for chain_id in range(60):
        chain = [words(chain_id, 60)]
        for pos in (18, 25, 32, 39):
            chain.append([*chain[-1][:pos], "changed", *chain[-1][pos + 1 :]])
        for i, text in enumerate(chain):
            rows.append((10 * chain_id + i, " ".join(text)))
            for start in range(11):
                if any(
                    jaccard(text[start : start + 50], earlier[start : start + 50])
                    >= 0.8
                    for earlier in chain[:i]
                ):
                    expected[10 * chain_id + i].update(range(start, start + 50))

    covered = defaultdict(set)
    # Use enough LSH bands that every similar pair shares a signature.
    for passage in find_repeated_passages(
        make_documents_df(spark, rows), PassageMatchConfig(bands=12)
    ).collect():
        assert passage.source_id == passage.doc_id - 1
        covered[passage.doc_id].update(range(passage.start, passage.end))
    assert len(covered) == 240
    assert covered == expected


def test_removes_passages_that_meet_threshold_only_as_a_whole(spark):
    """Every 50-word window spans a full edit, so none matches alone. Odd cases add fragments before the source."""
    edits = [
        (size, [size // 2 - 1], num_new_words)
        for size in (56, 57, 58, 60, 80, 90)
        for num_new_words in (2, 3)
    ]
    edits += [(135, [44, 88], 2), (220, [47, 88, 129, 170], 2)]
    rows, expected = [], {}
    for case, (size, positions, num_new_words) in enumerate(
        edit for edit in edits for _ in range(2)
    ):
        passage = words(case, size)
        altered = list(passage)
        for pos in positions:
            altered[pos : pos + 2] = [f"name{i}" for i in range(num_new_words)]
        if case % 2:
            rows += [
                (
                    100 * case + pos,
                    " ".join(words((case, pos), 50) + passage[pos : pos + 35]),
                )
                for pos in (0, 20)
            ]
        rows += [
            (100 * case + 50, " ".join(passage)),
            (100 * case + 51, f"Start {' '.join(altered)} end."),
        ]
        if jaccard(passage, altered) >= 0.8:
            expected[100 * case + 51] = (
                "Start end.",
                1,
                len(altered),
                [100 * case + 50],
            )
    cleaned_df = remove_repeated_passages(make_documents_df(spark, rows)).filter(
        "n_passages > 0 AND doc_id % 100 >= 50"
    )
    assert len(expected) == 16
    assert {row.doc_id: tuple(row[1:]) for row in cleaned_df.collect()} == expected


def test_excerpts_are_located_at_any_offset_in_long_source(spark):
    source = words("book", 25_000)
    excerpt_spans = [
        (0, 50),
        (6200, 4000),
        (8150, 60),
        (8191, 2300),
        (8192, 50),
        (16_383, 51),
        (24_950, 50),
    ]
    rows = enumerate(
        " ".join(source[start : start + size])
        for start, size in [(0, len(source)), *excerpt_spans]
    )
    covered = defaultdict(set)
    for passage in find_repeated_passages(make_documents_df(spark, rows)).collect():
        assert (passage.source_id, passage.source_start - passage.start) == (
            0,
            excerpt_spans[passage.doc_id - 1][0],
        )
        covered[passage.doc_id].update(range(passage.start, passage.end))
    assert covered == {
        doc_id: set(range(size))
        for doc_id, (_, size) in enumerate(excerpt_spans, start=1)
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def make_repeated_line_shingles(line_length: int) -> list[bytes]:
    """Return packed shingles for a synthetic line repeated 20 times, and a variant with one word changed per line."""
    line = words("cycle", line_length)
    texts = [
        " ".join(variant * 20).encode()
        for variant in (line, [*line[:10], "changed", *line[11:]])
    ]
    return passage_checks.packed_shingles(PassageMatchConfig(), texts).to_pylist()


@pytest.mark.parametrize(("length", "is_similar"), [(31, False), (60, True)])
def test_periodic_texts_skip_aligned_comparison_when_overlap_is_low(length, is_similar):
    candidates = [
        {
            "source_id": 0,
            "region": 0,
            "shift": -start,
            "first": start,
            "last": start + length,
        }
        for start in range(0, 10 * length, length)
    ]
    documents = [
        {
            "doc_id": doc_id,
            "candidates": candidates,
            "shingles": shingles,
            "spans": None,
        }
        for doc_id, shingles in enumerate(make_repeated_line_shingles(length))
    ]
    members = pa.Table.from_batches(
        passage_tiles.member_excerpts(
            PassageMatchConfig(), [pa.RecordBatch.from_pylist(documents)]
        )
    )
    with patch.object(
        passage_tiles, "aligned_passages", wraps=passage_checks.aligned_passages
    ) as compare_spy:
        matches = passage_tiles.match_tile(PassageMatchConfig(), members)
    assert (matches.num_rows > 0, compare_spy.called) == (is_similar, is_similar)


@pytest.mark.parametrize(("length", "is_similar"), [(31, False), (60, True)])
def test_periodic_texts_skip_longest_match_search_when_overlap_is_low(
    length, is_similar
):
    source, target = (
        passage_checks.Excerpt(0, 0, passage_checks.unpack_shingles(packed))
        for packed in make_repeated_line_shingles(length)
    )
    with patch.object(
        passage_checks, "_longest_from", wraps=passage_checks._longest_from
    ) as search_spy:
        matches = list(
            passage_checks.longer_passages(
                PassageMatchConfig(), target, source, 0, np.ones(20 * length, bool)
            )
        )
    assert (bool(matches), search_spy.called) == (is_similar, is_similar)


def test_dissimilar_periodic_texts_are_pruned_once_for_all_shifts():
    line = words("cycle", 20)
    edited_line = [*line[:10], "changed", *line[11:]]
    texts = [
        " ".join(text).encode()
        for text in (line * 40, edited_line * 40, line[3:] + line * 40)
    ]
    candidates = [
        {"source_id": 0, "region": 0, "shift": -pos, "first": pos, "last": pos + 20}
        for pos in (0, 20, 40)
    ]
    documents = [
        {
            "doc_id": doc_id,
            "candidates": candidates,
            "shingles": shingles,
            "spans": None,
        }
        for doc_id, shingles in enumerate(
            passage_checks.packed_shingles(PassageMatchConfig(), texts).to_pylist()
        )
    ]
    members = pa.Table.from_batches(
        passage_tiles.member_excerpts(
            PassageMatchConfig(), [pa.RecordBatch.from_pylist(documents)]
        )
    )
    tile = passage_tiles._Tile(PassageMatchConfig(), members.to_pylist())
    with patch.object(
        passage_tiles, "fewest_others", wraps=passage_checks.fewest_others
    ) as bound_spy:
        assert all(
            tile._are_unlike_cycles(target, source)
            for target in (3, 4, 5)
            for source in (0, 1, 2)
        )
    assert bound_spy.call_count == 6
    assert not any(
        tile._are_unlike_cycles(target, source)
        for target in (6, 7, 8)
        for source in (0, 1, 2)
    )


def make_record_batch(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": [doc_id for doc_id, _ in rows],
            "text": [text.encode() for _, text in rows],
        }
    )


def test_candidates_match_naive_grouping_by_signature(spark, monkeypatch):
    monkeypatch.setattr(passages, "_BUCKET_CELLS", 500)
    shared = [words("common", 70), words("cycle", 9) * 15, []]
    rows = [
        (
            37 * n % 61 - 5,
            " ".join(words(n, n) + shared[n % 3] + words(("pair", n // 2), 55)),
        )
        for n in range(60)
    ]
    cells_by_signature = defaultdict(list)
    intervals = defaultdict(list)
    # Hash ties are broken by position within a batch, so the reference and the operator need identical batches.
    documents_df = (
        make_documents_df(spark, rows)
        .repartition(3, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    schema = "signature BIGINT, doc_id BIGINT, first INT, last INT, anchor INT"
    encoded_df = documents_df.selectExpr("doc_id", "binary(text) AS text")
    for cell in encoded_df.mapInArrow(
        partial(signature_cells, PassageMatchConfig()), schema
    ).collect():
        cells_by_signature[cell["signature"]].append(
            (cell["doc_id"], cell["anchor"], cell["first"], cell["last"])
        )
    for cells in cells_by_signature.values():
        source_id, source_anchor, *_ = min(cells)
        for doc_id, anchor, *bounds in cells if source_id < max(cells)[0] else ():
            intervals[doc_id, source_id, source_anchor - anchor, 0] += bounds
    actual = passages._candidates(documents_df, PassageMatchConfig()).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*key, min(bounds), max(bounds)) for key, bounds in intervals.items()
    )


def test_frequent_passage_does_not_skew_signature_buckets():
    def get_bucket_sizes(num_copies: int) -> dict[int, int]:
        batch = make_record_batch(
            [(doc_id, make_text("common", 50)) for doc_id in range(num_copies)]
        )
        (bucketed_batch,) = cell_buckets.cells_by_bucket(
            PassageMatchConfig(), 128, [batch]
        )
        return {row["bucket"]: len(row["cells"]) for row in bucketed_batch.to_pylist()}

    sizes = get_bucket_sizes(2000)
    assert {
        bucket: size for bucket, size in sizes.items() if bucket >= 0
    } == get_bucket_sizes(2)
    assert max(sizes.values()) < sum(sizes.values()) / 64


def make_tile(
    texts: list[list[str]],
    matched_spans: dict[int, list],
    config: PassageMatchConfig = PassageMatchConfig(),
) -> pa.Table:
    """Build a tile with one member per full text, each aligned to the start of the first text."""
    packed = passage_checks.packed_shingles(
        config, [" ".join(text).encode() for text in texts]
    ).to_pylist()
    documents = []
    for doc_id, (text, shingles) in enumerate(zip(texts, packed)):
        candidate = {
            "source_id": 0,
            "region": 0,
            "shift": 0,
            "first": 0,
            "last": len(text) - config.min_words,
        }
        documents.append(
            {
                "doc_id": doc_id,
                "candidates": [candidate],
                "shingles": shingles,
                "spans": matched_spans.get(doc_id),
            }
        )
    return pa.Table.from_batches(
        passage_tiles.member_excerpts(config, [pa.RecordBatch.from_pylist(documents)])
    )


def test_skips_cluster_comparison_when_only_inserted_words_are_unmatched():
    passage = words("family", 200)
    cluster = [[*passage, f"ending{i}"] for i in range(40)]
    members = make_tile(
        [*cluster, [*passage[:100], "two", "words", *passage[100:]]],
        {40: [[0, 100], [102, 202]]},
    )
    with patch.object(
        passage_tiles, "longer_passages", wraps=passage_checks.longer_passages
    ) as compare_spy:
        matches = passage_tiles.match_tile(PassageMatchConfig(), members).to_pylist()
    assert {row["doc_id"] for row in matches} == set(range(1, 40))
    assert sum(call.args[1].doc_id == 40 for call in compare_spy.call_args_list) == 0


@pytest.mark.parametrize("vocabulary", [2, 3, 1000])
@pytest.mark.parametrize(
    "repeats",
    [
        PassageMatchConfig(),
        PassageMatchConfig(min_words=12, shingle_words=2, percent=60),
    ],
)
def test_pruning_by_shared_run_bounds_does_not_change_matches(vocabulary, repeats):
    """Use synthetic chains of near-duplicates with words replaced, inserted, deleted and repeated."""
    rng = random.Random(vocabulary)
    texts = [[f"w{rng.randrange(vocabulary)}" for _ in range(160)]]
    for _ in range(60):
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(1, 6)):
            pos = rng.randrange(len(text))
            src_pos = rng.randrange(len(text))
            text[pos : pos + rng.randrange(3)] = rng.choice(
                [[], [f"new{src_pos % 3}"], text[src_pos : src_pos + 7]]
            )
        texts.append(text)
    members = make_tile(texts, {}, repeats)
    matches = passage_tiles.match_tile(repeats, members)
    with patch.object(
        passage_tiles._Tile,
        "_gaining",
        lambda tile, index, sources, *_: np.ones(len(sources), bool),
    ):
        assert (
            matches.to_pylist()
            == passage_tiles.match_tile(repeats, members).to_pylist()
            != []
        )


@pytest.mark.parametrize("length", [1, 7, 30])
def test_batched_verification_of_periodic_text_does_not_change_matches(
    monkeypatch, length
):
    """Each text is a repeated synthetic line with random word insertions and replacements."""
    rng, texts = random.Random(length), []
    for _ in range(20):
        text = words("cycle", length) * (240 // length)
        for pos in rng.sample(range(230), 5):
            text[pos : pos + rng.randrange(3)] = [f"new{rng.randrange(2)}"]
        texts.append(text)
    members = make_tile(texts, {})
    matches = passage_tiles.match_tile(PassageMatchConfig(), members)
    monkeypatch.setattr(passage_checks, "_TABLE_CELLS", 0)
    assert (
        matches.to_pylist()
        == passage_tiles.match_tile(PassageMatchConfig(), members).to_pylist()
        != []
    )
