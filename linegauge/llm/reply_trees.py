"""Flatten reply trees into linear training conversations using only Spark SQL functions.

Pointer jumping doubles the distance of each message's ancestor pointer with every self-join, so depth d
takes log2(d) joins on ids and scores alone. This gives the length and score of every root-to-leaf path.
The pointers from each step are retained to reconstruct the top paths, and texts are attached last.

The texts of a regular tree are shuffled once, by tree. A skewed tree is never collected into one partition:
its texts are partitioned by message and then by path, so the largest unit is a single output row.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linegauge.llm.chat_template import END, escape, turn_header
from linegauge.llm.documents import prepare_lookup_join_side
from linegauge.sources.scratch import materialize

SKEW_THRESHOLD_ROWS = 10_000

_NODE_KEY = ["tree_id", "message_id"]
_CONTENT_COLUMNS = ["role", "text"]
_PATH_COLUMNS = ["tree_id", "leaf_id", "path_rank", "path_score"]


def format_reply_trees(
    messages: DataFrame,
    *,
    paths_per_tree: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
    crowd_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Format the top `paths_per_tree` root-to-leaf paths of each tree with `chat_template`.

    `messages` has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked by mean
    score, with unscored paths last; ties go to the longer path, then the smaller leaf id. Returns
    `tree_id`, `leaf_id`, `path_rank`, `path_score`, `n_turns`, `formatted`, and `loss_spans`: the code
    point ranges in `formatted`, end exclusive, that contain the texts of `loss_roles`.

    A null role or text is treated as empty, and a null or NaN score as missing. Texts are never truncated.
    A message with a null or unknown parent is a root. Messages with a null tree or message id, and those
    in or below a cycle, are dropped. Rows are deduplicated on both ids, keeping the highest score, then the
    first by parent, role and text. Empty input gives empty output. Other columns are ignored.

    `messages` is evaluated more than once, so it must be deterministic. A tree with more than `crowd_rows`
    rows is treated as skewed and distributed across tasks, which does not change the result.
    """
    messages = messages.select(
        *_NODE_KEY,
        "parent_id",
        *(F.coalesce(name, F.lit("")).alias(name) for name in _CONTENT_COLUMNS),
        F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score"),
    ).dropna(subset=_NODE_KEY)
    nodes = materialize(
        _deduplicate_messages(messages.drop(*_CONTENT_COLUMNS)), "reply-links"
    )
    ancestor_tables = _build_ancestor_tables(nodes)
    paths = materialize(
        _expand_paths(
            _select_top_leaves(nodes, ancestor_tables, paths_per_tree), ancestor_tables
        ),
        "reply-paths",
    )

    tree_sizes = messages.groupBy("tree_id").count()
    skewed_ids = prepare_lookup_join_side(
        tree_sizes.filter(F.col("count") > crowd_rows).select("tree_id"),
        "crowded-trees",
    )
    regular_turns = _attach_message_contents(
        *(df.join(skewed_ids, "tree_id", "left_anti") for df in (messages, paths))
    )
    skewed_messages = _deduplicate_messages(
        messages.join(skewed_ids, "tree_id", "left_semi"), *_CONTENT_COLUMNS
    )
    return _format_conversations(regular_turns, loss_roles).union(
        _format_conversations(
            skewed_messages.join(paths.hint("merge"), _NODE_KEY), loss_roles
        )
    )


def _dedup_window(*content_columns: str) -> WindowSpec:
    """Rank duplicates. `content_columns` are only final tiebreakers, so they never affect the parent or score."""
    return Window.partitionBy(*_NODE_KEY).orderBy(
        F.desc("score"), "parent_id", *content_columns
    )


def _deduplicate_messages(messages: DataFrame, *content_columns: str) -> DataFrame:
    ranked = messages.withColumn(
        "version", F.row_number().over(_dedup_window(*content_columns))
    )
    return ranked.filter("version = 1").drop("version")


def _attach_message_contents(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """Attach message contents to each path row using a single sort that leaves the rows partitioned by tree."""
    message_window = _dedup_window("contents").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        messages.select(
            *_NODE_KEY,
            "parent_id",
            "score",
            F.struct(*_CONTENT_COLUMNS).alias("contents"),
        )
        .unionByName(paths, allowMissingColumns=True)
        .repartition("tree_id")
        .withColumn(
            "contents", F.first("contents", ignorenulls=True).over(message_window)
        )
        .filter(F.isnotnull("leaf_id"))
        .select(*_PATH_COLUMNS, "position", "contents.*")
    )


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build tables where table `i` aggregates up to `2**i` messages from each node and stores the next `ancestor`.

    A message with a null `ancestor` has reached its root and is omitted from later tables.
    """
    parents = nodes.selectExpr(
        "tree_id", "message_id AS parent_id", "message_id AS ancestor"
    )
    base_table = nodes.join(parents, ["tree_id", "parent_id"], "left").selectExpr(
        *_NODE_KEY,
        "ancestor",
        "1L AS n_turns",
        "zeroifnull(score) AS score_sum",
        "bigint(isnotnull(score)) AS n_scores",
    )
    sum_columns = ["n_turns", "score_sum", "n_scores"]
    ancestor_tables = [materialize(base_table, "reply-climb")]
    previous_count = None
    while True:
        incomplete_paths = _filter_incomplete_paths(ancestor_tables[-1])
        count = incomplete_paths.count()
        # Each iteration completes at least one path, unless only cycles remain.
        if count in (0, previous_count):
            return ancestor_tables
        ancestors = _union_complete_paths(ancestor_tables).unionByName(incomplete_paths)
        ancestors = ancestors.select(
            "tree_id",
            F.col("message_id").alias("ancestor"),
            F.struct("ancestor", *sum_columns).alias("up"),
        )
        next_table = incomplete_paths.join(
            ancestors, ["tree_id", "ancestor"]
        ).selectExpr(
            *_NODE_KEY,
            "up.ancestor AS ancestor",
            *(f"{name} + up.{name} AS {name}" for name in sum_columns),
        )
        ancestor_tables.append(materialize(next_table, "reply-climb"))
        previous_count = count


def _filter_incomplete_paths(ancestor_table: DataFrame) -> DataFrame:
    return ancestor_table.filter(F.isnotnull("ancestor"))


def _union_complete_paths(ancestor_tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, ancestor_tables).filter(F.isnull("ancestor"))


def _select_top_leaves(
    nodes: DataFrame, ancestor_tables: list[DataFrame], paths_per_tree: int
) -> DataFrame:
    """Select each tree's top leaves. Spark applies the limit before the shuffle, so large trees cause no skew."""
    parent_ids = nodes.selectExpr("tree_id", "parent_id AS message_id").distinct()
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("path_score"), F.desc("n_turns"), "message_id"
    )
    return (
        _union_complete_paths(ancestor_tables)
        .join(parent_ids, _NODE_KEY, "left_anti")
        .withColumn("path_score", F.try_divide("score_sum", "n_scores"))
        .withColumn("path_rank", F.row_number().over(rank_window))
        .filter(F.col("path_rank") <= paths_per_tree)
        .withColumnRenamed("message_id", "leaf_id")
    )


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each path into one row per message. Each distance from the leaf has a unique binary decomposition."""
    turns = leaves.selectExpr(
        *_PATH_COLUMNS, "leaf_id AS message_id", "n_turns AS position"
    )
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables[:-1]))):
        node_and_ancestor = f"""inline(array(
            struct(message_id, position), struct(ancestor AS message_id, position - {1 << level} AS position)))"""
        pointers = _filter_incomplete_paths(ancestor_table).select(
            *_NODE_KEY, "ancestor"
        )
        turns = (
            turns.join(pointers, _NODE_KEY, "left")
            .selectExpr(*_PATH_COLUMNS, node_and_ancestor)
            .filter(F.isnotnull("message_id"))
        )
    return turns


def _format_conversations(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    cumulative_window = Window.partitionBy("tree_id", "leaf_id").orderBy("position")
    body_end = F.sum(F.length("turn")).over(cumulative_window) - len(END)
    span = F.when(
        F.isnotnull("loss_chars"),
        F.struct((F.col("end") - F.col("loss_chars")).alias("start"), "end"),
    )
    return (
        turns.withColumn("body", escape(F.col("text")))
        .withColumn("turn", F.concat(turn_header(F.col("role")), "body", F.lit(END)))
        .withColumn(
            "loss_chars", F.when(F.col("role").isin(*loss_roles), F.length("body"))
        )
        .withColumn("end", body_end)
        .groupBy(*_PATH_COLUMNS)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", "turn"))).turn, ""
            ).alias("formatted"),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
        )
    )
