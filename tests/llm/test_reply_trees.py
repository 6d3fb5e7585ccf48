import math
import random
import re
from statistics import mean

import pytest
from pyspark.sql import functions as F

from linegauge.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_loss_mask_texts,
    parse_turns,
    unescape,
)
from linegauge.llm.reply_trees import SKEW_THRESHOLD_ROWS, format_reply_trees
from linegauge.sources.small import create_small_df
from tests.llm.corpus import get_executed_plan

# All messages in this module are synthetic test data.
SCHEMA = "tree_id BIGINT, message_id BIGINT, parent_id BIGINT, role STRING, text STRING, score DOUBLE"
EDGE_CASE_FRAGMENTS = [
    *CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "|end|>",
    "/s>",
    "INST]",
    "$1",
    "🙂",
    "\n",
    "\ufeff",
    "ok",
]

with_and_without_hot_keys = pytest.mark.parametrize(
    "crowd_rows", [SKEW_THRESHOLD_ROWS, 1], ids=["gathered", "spread"]
)


def collect_conversations(spark, messages: list, **options) -> dict:
    messages_df = create_small_df(spark, messages, SCHEMA).selectExpr(
        "*", "0 AS ancestor", "0 AS position", "0 AS turn"
    )
    formatted_df = format_reply_trees(messages_df, **options)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(formatted_df))
    text_col = F.col("formatted")
    parsed_df = formatted_df.select(
        "tree_id",
        "path_rank",
        parse_turns(text_col),
        extract_loss_mask_texts(text_col, F.col("loss_spans")),
    )
    return {
        (tree_id, rank): (list(map(tuple, turns)), loss_texts)
        for tree_id, rank, turns, loss_texts in parsed_df.collect()
    }


@with_and_without_hot_keys
def test_top_ranked_paths_match_brute_force_traversal(spark, crowd_rows):
    rng, messages, expected = random.Random(8), [], {}
    for tree_id, size in enumerate([1, 2, 9, 33, 60, 60]):
        paths = {None: []}
        for node in range(size):
            parent = (
                max(node - rng.choice([1, 1, 1, 5] if tree_id > 3 else [1]), 0)
                if node
                else None
            )
            role, text = rng.choice(["user", "assistant", "<|end|>"]), "".join(
                rng.choices(EDGE_CASE_FRAGMENTS, k=node % 6)
            )
            messages.append(
                (tree_id, node, parent, role, text, float(rng.randrange(3)))
            )
            paths[node] = [*paths[parent], messages[-1]]
        leaves = set(range(size)) - {
            message[2] for message in messages if message[0] == tree_id
        }
        ranked_leaves = sorted(
            leaves,
            key=lambda leaf: (
                -mean(turn[5] for turn in paths[leaf]),
                -len(paths[leaf]),
                leaf,
            ),
        )
        for rank, leaf in enumerate(ranked_leaves[:3], start=1):
            turns = [turn[3:5] for turn in paths[leaf]]
            expected[tree_id, rank] = turns, [
                text for role, text in turns if role == "assistant"
            ]
    assert (
        collect_conversations(spark, messages, paths_per_tree=3, crowd_rows=crowd_rows)
        == expected
    )


@with_and_without_hot_keys
def test_handles_nulls_duplicates_orphans_and_cycles(spark, crowd_rows):
    long_text = "é " * 200_000
    messages = [
        (1, 1, None, None, None, None),
        (1, 2, 1, "assistant", "unscored", math.nan),
        (1, 3, 1, "assistant", long_text, -1.0),
        (1, 3, 1, "assistant", long_text, -1.0),
        (1, 3, 1, "assistant", "a worse version", -2.0),
        (2, 1, 99, "user", "orphan", 0.0),
        *(
            (3, node, parent, "user", "cycle", 0.0)
            for node, parent in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ),
        (None, 1, None, "user", "no tree", 0.0),
        (4, None, None, "user", "no id", 0.0),
    ]
    expected = {
        (1, 1): ([("", ""), ("assistant", long_text)], [long_text]),
        (2, 1): ([("user", "orphan")], []),
    }
    assert collect_conversations(spark, messages, crowd_rows=crowd_rows) == expected


@with_and_without_hot_keys
def test_deduplication_takes_parent_and_text_from_same_row(spark, crowd_rows):
    messages = [
        (1, 1, None, "user", "first question", 0.0),
        (1, 2, None, "user", "second question", 0.0),
        (1, 3, 2, "assistant", "a reply to the second", 1.0),
        (1, 3, 1, "assistant", "the reply to the first", 1.0),
        (1, 3, 1, "assistant", "yet another reply to the first", 1.0),
    ]
    turns = [("user", "first question"), ("assistant", "the reply to the first")]
    assert collect_conversations(spark, messages, crowd_rows=crowd_rows) == {
        (1, 1): (turns, ["the reply to the first"])
    }


def test_escape_removes_control_strings_and_round_trips(spark):
    rng = random.Random(9)
    texts_df = create_small_df(
        spark,
        [["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=6))] for _ in range(3000)],
        "text STRING",
    )
    for text, escaped, restored in texts_df.select(
        "text", escape(texts_df.text), unescape(escape(texts_df.text))
    ).collect():
        assert restored == text
        assert not any(control in escaped for control in CONTROL_STRINGS)
    plain_text = r"a[0] < b \ <|other|>"
    assert spark.range(1).select(escape(F.lit(plain_text))).first()[0] == plain_text


def test_loss_mask_extraction_handles_many_spans(spark):
    span_text, num_spans = "\ufeffné 🙂", 50_000
    spans = F.expr(
        f"transform(sequence(0, {num_spans - 1}), n -> struct(6 * n AS start, 6 * n + 5 AS end))"
    )
    assert (
        spark.range(1)
        .select(
            extract_loss_mask_texts(F.repeat(F.lit(f"{span_text}|"), num_spans), spans)
        )
        .first()[0]
        == [span_text] * num_spans
    )


def test_empty_input_returns_no_conversations(spark):
    assert collect_conversations(spark, []) == {}
