"""Connected components of a graph with integer nodes.

Each iteration contracts the edges within each partition, then rewires them across partitions with the
alternating large-star/small-star algorithm (Kiveris et al., 2014). The number of iterations is logarithmic
in a component's diameter, and no task has to hold an entire component or all edges of a node.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from newstide.llm.workspace import Workspace

LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Given (node, hub) edges, return one edge from each node to the smallest node in its component.

    The smallest node itself has no row. ``edges`` is read twice, so it should be materialized.
    """
    n_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    while True:
        star_edges = workspace.store(
            _contract_within_partitions(edges.coalesce(n_partitions))
        )
        if _is_star_forest(star_edges):
            return star_edges
        edges = workspace.store(
            _small_star(workspace.store(_large_star(star_edges, workspace)), workspace)
        )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= LINKS_PER_TASK:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    return edges.mapInArrow(contract_partition, "node long, hub long")


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([edges["node"], edges["hub"]]), return_inverse=True
    )
    parents = np.arange(len(nodes))
    while (parents[endpoints[0]] != parents[endpoints[1]]).any():
        np.minimum.at(
            parents, parents[endpoints].max(axis=0), parents[endpoints].min(axis=0)
        )
        while (parents != parents[parents]).any():
            parents = parents[parents]
    is_leaf = nodes != nodes[parents]
    return pa.record_batch({"node": nodes[is_leaf], "hub": nodes[parents][is_leaf]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple hubs and no hub has a hub of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, hub, false) AS (node, has_hub)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("has_hub").alias("has_hub"), count("*").alias("n_links")
    )
    return node_stats.filter("has_hub AND n_links > 1").count() == 0


def _min_hub_per_node(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Materialize each node's smallest hub, as Spark only splits skewed keys if it shuffles both sides for the join."""
    return workspace.store(edges.groupBy("node").agg(F.min("hub").alias("least")))


def _large_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _min_hub_per_node(edges, workspace).withColumnRenamed("node", "hub"),
        "hub",
        "left",
    )
    return joined.select("node", coalesce("least", "hub").alias("hub")).distinct()


def _small_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    joined = edges.join(_min_hub_per_node(edges, workspace), "node")
    return joined.selectExpr(
        "if(hub = least, node, hub) AS node", "least AS hub"
    ).distinct()
