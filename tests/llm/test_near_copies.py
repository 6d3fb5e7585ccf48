import random
from itertools import combinations

import pytest

from linegauge.llm.bottom_k import SimilarityConfig
from linegauge.llm.components import connected_components
from linegauge.llm.near_copies import find_near_duplicates
from linegauge.sources.small import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_text,
    reference_connected_components,
    split_words,
    words,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = split_words(text)
    return (
        {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, 1))
        }
        if tokens
        else set()
    )


def make_varied_texts() -> list[str]:
    rng, texts = random.Random(2), []
    for cluster_id, length in enumerate([12, 60, 300, 300, 1500]):
        for variant in range(25):
            edited = words(cluster_id, length)
            for _ in range(rng.randrange(1 + length // 25)):
                edited[rng.randrange(length)] = f"edit{rng.random()}"
            texts.append(" ".join(edited[: length - variant % 3]))
    # A chain of overlapping texts to exercise transitive matches, and documents dominated by one shared passage.
    texts += [
        " ".join(words("chain", 900)[start : start + 200])
        for start in range(0, 600, 20)
    ]
    texts += [
        f"{make_text(('own', n), 1 + n % 40)} {make_text('passage', 90)}"
        for n in range(120)
    ]
    # Sets of 100 and 80 shingles are exactly at the Jaccard threshold; 100 and 79 are just below it.
    texts += [
        make_text("on", 104),
        make_text("on", 84),
        make_text("below", 104),
        make_text("below", 83),
    ]
    texts += [
        "two words",
        "TWO\twords",
        "two words more",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "block_shingles", [1_000_000, 15_000], ids=["whole lists", "many tiles"]
)
def test_clusters_match_all_pairs_comparison(spark, block_shingles):
    rows = [
        *make_edge_case_rows(),
        (52, make_text("long", 29_000)),
        *enumerate(make_varied_texts(), start=100),
    ]
    shingle_sets = {
        doc_id: shingles(text, 5) for doc_id, text in rows if doc_id is not None
    }
    sizes = {doc_id: len(shingle_set) for doc_id, shingle_set in shingle_sets.items()}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and 100 * overlap >= 80 * (sizes[a] + sizes[b] - overlap)
    ]
    expected = [
        (n, sizes[n], min_id, n == min_id)
        for n, min_id in reference_connected_components(shingle_sets, edges).items()
    ]
    assert (
        sorted(
            find_near_duplicates(
                make_documents_df(spark, rows), block_shingles=block_shingles
            ).collect()
        )
        == expected
    )


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(3)
    edges = [(n, n + 20) for n in range(200)] + [(-1, n) for n in range(300, 380)]
    edges += [(rng.randrange(400, 560), rng.randrange(400, 560)) for _ in range(100)]
    result_df = connected_components(
        create_small_df(spark, edges, "left BIGINT, right BIGINT"), links_per_task=60
    )
    assert dict(result_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_rejects_sketch_size_too_small_for_miss_rate():
    with pytest.raises(ValueError, match="miss rate"):
        SimilarityConfig(sketch_size=4)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
