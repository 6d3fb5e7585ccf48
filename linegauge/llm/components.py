"""Distributed connected components by recursive graph contraction.

Each task contracts its partition of the edges into star graphs. When tasks assign a node to different centres,
those centres are connected by edges, and the resulting smaller graph is solved recursively.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.llm.documents import prepare_skew_join_side
from linegauge.llm.words import mix64
from linegauge.sources.scratch import materialize

_COMPONENT_SCHEMA = "doc_id BIGINT, component_id BIGINT"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each id in the `left` and `right` columns as `doc_id`, with its component's minimum id as `component_id`.

    `edges` is read more than once, so it should be materialized.
    """
    return _compute_components(edges, links_per_task, level=1)


def _compute_components(edges: DataFrame, links_per_task: int, level: int) -> DataFrame:
    num_partitions = math.ceil(edges.count() / links_per_task)
    if num_partitions <= 1:
        return materialize(
            edges.coalesce(1).mapInArrow(
                partial(_contract_to_stars, None), _COMPONENT_SCHEMA
            ),
            "components",
        )

    partitioned_edges = edges.repartitionByRange(num_partitions, "left", "right")
    stars = materialize(
        partitioned_edges.mapInArrow(
            partial(_contract_to_stars, level), _COMPONENT_SCHEMA
        ).toDF("node", "centre"),
        "stars",
    )
    min_centres = prepare_skew_join_side(
        stars.groupBy("node").agg(F.min("centre").alias("home")), "star-homes"
    )
    centre_edges = (
        stars.join(min_centres, "node")
        .filter("centre != home")
        .selectExpr("home AS left", "centre AS right")
    )
    centre_components = _compute_components(
        materialize(centre_edges.distinct(), "bridges"), links_per_task, level + 1
    ).toDF("home", "top")

    labelled_nodes = materialize(
        min_centres.join(centre_components, "home", "left").selectExpr(
            "node", "coalesce(top, home) AS name"
        ),
        "named",
    )
    component_ids = prepare_skew_join_side(
        labelled_nodes.groupBy("name").agg(F.min("node").alias("component_id")),
        "smallest",
    )
    return materialize(
        labelled_nodes.join(component_ids, "name").selectExpr(
            "node AS doc_id", "component_id"
        ),
        "components",
    )


def _contract_to_stars(
    seed: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to its component's centre: the minimum id, or a random node if `seed` is given.

    Random centres shrink a path of increasing ids by a constant factor; the minimum id would remove only one edge.
    """
    edge_arrays = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.hstack(edge_arrays).ravel()
    priority = (
        endpoints
        if seed is None
        else mix64(endpoints.view(np.uint64) + np.uint64(seed << 48))
    )
    _, first_indices, node_indices = np.unique(
        priority, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))

    edges = node_indices.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"doc_id": nodes, "component_id": nodes[parent]})
