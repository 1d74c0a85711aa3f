"""Weighted PageRank using iterative joins of scores and edges. Small topics each run in a single task."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from newstide.graph.word_graph import (
    WordGraph,
    encode_edge_endpoints,
    per_topic,
    split_topics_by_size,
)
from newstide.operators.joins import SaltedRows, join_summary
from newstide.session import checkpoint

DAMPING = 0.85
_STEPS_PER_CHECKPOINT = 4


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the relaxation factor for each iteration of Chebyshev acceleration (Golub and Varga, 1961).

    The method applies because an undirected graph's transition matrix has real eigenvalues. At the default
    damping, the error shrinks by a factor of 0.56 per iteration instead of 0.85, saving about 75% of iterations.
    """
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - damping**2 * omega / 4)
        yield omega


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-9
) -> DataFrame:
    """Return the ``strength`` and PageRank ``score`` of each word in (topic, word1, word2, weight) edges.

    Scores sum to 1 within each topic. Iteration stops when no score's relative change in one
    iteration exceeds ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance < math.ulp(1e3):
        raise ValueError(
            "damping must lie in [0, 1), and tolerance well above rounding error"
        )
    small_edges, large_edges = split_topics_by_size(edges)
    ranks = _pagerank_per_topic(small_edges, damping, tolerance)
    if large_edges is None:
        return ranks
    return ranks.unionByName(
        _pagerank_distributed(WordGraph.from_edges(large_edges), damping, tolerance)
    )


def _pagerank_per_topic(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    def run_power_iteration(pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints, words = encode_edge_endpoints(pdf)
        src = endpoints.ravel()
        dst = endpoints[::-1].ravel()
        weights = np.tile(pdf["weight"], 2)
        strength = np.bincount(src, weights)
        previous_scores = np.zeros(len(words))
        scores = np.full(len(words), 1 / len(words))
        while (
            np.abs(scores - previous_scores) > (1 - damping) * tolerance * scores
        ).any():
            contributions = np.bincount(dst, weights * (scores / strength)[src])
            previous_scores = scores
            scores = (1 - damping) / len(words) + damping * contributions
        ranks = pd.DataFrame(
            {"word": words, "strength": strength.astype("int64"), "score": scores}
        )
        return ranks.assign(topic=pdf["topic"].iloc[0])

    return per_topic(
        edges,
        run_power_iteration,
        "topic string, word string, strength bigint, score double",
    )


def _pagerank_distributed(
    graph: WordGraph, damping: float, tolerance: float
) -> DataFrame:
    node_counts = graph.nodes.groupBy("topic").count()
    nodes = join_summary(graph.nodes, node_counts, ["topic"]).withColumn(
        "even", 1 / col("count")
    )
    # Zero-weight self-loops pass each node's own state through the same aggregation.
    self_loops = nodes.select(
        "node", col("node").alias("other"), lit(0).alias("weight")
    )
    links = graph.links.drop("topic").unionByName(self_loops).hint("rebalance", "other")
    # Sort the links for better compression, since they are shuffled again after every checkpoint.
    links = checkpoint(links.sortWithinPartitions("node", "other"))
    scores = checkpoint(
        nodes.selectExpr("node", "strength", "even", "even score", "even previous")
    )
    salted_links = SaltedRows(links, ["node"], reused=True)

    relaxation_factors = _chebyshev_weights(damping)
    while True:
        for omega in islice(relaxation_factors, _STEPS_PER_CHECKPOINT):
            # Use a shuffle join: a broadcast would send all scores through the driver on every iteration.
            scores = _pagerank_step(
                salted_links.join(scores, shuffled=True), damping, omega
            )
        scores = checkpoint(scores)
        if scores.where(f"abs(score - previous) > {tolerance} * score").isEmpty():
            ranks = graph.nodes.join(scores.select("node", "score"), "node")
            return ranks.select("topic", "word", "strength", "score")


def _pagerank_step(messages: DataFrame, damping: float, omega: float) -> DataFrame:
    node_state_aggs = [
        expr(f"max(if(node = other, {column}, NULL)) AS {column}")
        for column in ("strength", "even", "score", "previous")
    ]
    aggregated_df = messages.groupBy("other").agg(
        expr("sum(score * weight / strength) AS inflow"), *node_state_aggs
    )
    power_update_sql = f"{1 - damping}D * even + {damping}D * inflow"
    return aggregated_df.selectExpr(
        "other AS node",
        "strength",
        "even",
        f"previous + {omega}D * ({power_update_sql} - previous) AS score",
        "score AS previous",
    )
