"""Synthetic documents and pure-Python reference implementations for testing the corpus operators."""

import random
import re
import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.sources.small import create_small_df

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = "key range run content kept extras version count value score start end spans set a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "It's  two  spaces,\r\n\r\n tabs\tand　   wide ones \n",
    "naïve café ß 再検査 🙂🙂 é è\n\nend <|endoftext|> after",
    "x" * 5000 + " " + "y" * 70 + " nul\0byte",
]


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("aeiounrstlmké", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def make_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with a few partitions and extra columns that collide with internal column names."""
    df = create_small_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(3)
    return df.select(F.lit("first").alias("lang"), "*").withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("x"))
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, make_text("long", 30_000)),
        (51, "twice"),
        (51, "twice"),
        (None, "no id"),
    ]


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
