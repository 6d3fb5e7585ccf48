import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linegauge.llm import exact_copies
from linegauge.llm.exact_copies import (
    drop_exact_copies,
    find_exact_duplicates,
    fold_case_and_space,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, get_executed_plan

ROWS = [
    *make_edge_case_rows(),
    (None, "One"),
    (51, "same id, other text"),
    *(
        (n, "hot" if n % 3 == 0 else f"the same long opening {n % 400}")
        for n in range(100, 1300)
    ),
]


def reference_deduplicate(choose_id) -> Counter:
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, keep_id, len(ids), n == ids.index(keep_id), digest)
            for n, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_keeps_one_row_per_distinct_text(spark, keep, choose):
    assert Counter(
        map(
            tuple,
            find_exact_duplicates(make_documents_df(spark, ROWS), keep=keep).collect(),
        )
    ) == reference_deduplicate(choose)


def test_sort_key_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_copies,
        "_sort_key",
        lambda content: F.lpad(F.hex(F.length(content) % 2), 32, "0"),
    )
    assert Counter(
        map(tuple, find_exact_duplicates(make_documents_df(spark, ROWS)).collect())
    ) == reference_deduplicate(min)


def test_skewed_group_is_spread_across_partitions_without_python_udfs(spark):
    result_df = find_exact_duplicates(make_documents_df(spark, ROWS)).withColumn(
        "task", F.spark_partition_id()
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
    assert max(Counter(row.task for row in result_df.collect()).values()) < 0.2 * len(
        ROWS
    )


def test_deduplicates_on_normalised_text_and_preserves_original_rows(spark):
    documents_df = make_documents_df(
        spark,
        [(1, " Ünïcode  TEXT\n"), (2, "ünïcode text"), (3, None), (3, None), (4, "")],
    )
    deduplicated_df = drop_exact_copies(documents_df, normalise=fold_case_and_space)
    assert sorted(deduplicated_df.collect()) == sorted(
        documents_df.where("doc_id IN (1, 3)").distinct().collect()
    )
    assert deduplicated_df.columns == documents_df.columns


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0
