"""Louvain community detection (Blondel et al., 2008) with synchronous node moves.

In each sweep, every node finds the neighboring community with the highest modularity gain. A hash marks
each community as either a source or a target of moves, so nodes never swap communities or follow a
neighbor that is leaving. Once the total available gain is too small, communities are aggregated into
nodes and the process repeats on the coarsened graph.

Large graphs are processed with distributed joins, then in a single task once they are small enough. Both
implementations use the same hashes and arithmetic, so the result does not depend on which one runs a level.
"""

import hashlib
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, md5, when

from newstide.graph.word_graph import symmetrize_edges, per_topic, split_topics_by_size
from newstide.operators.joins import join_summary
from newstide.session import checkpoint, materialize

# A topic's level has converged when its candidate moves gain at most MIN_GAIN modularity, in units of 1e-9.
# Synchronous moves are not guaranteed to converge, so each level is also capped at MAX_SWEEPS.
MIN_GAIN = 2_000_000
MAX_SWEEPS = 16

_BILLION = 1e9


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each word in (topic, word1, word2, weight) edges to a ``community``, labeled by its smallest word."""
    links = symmetrize_edges(
        edges.withColumnsRenamed({"word1": "node", "word2": "other"}), "node", "other"
    )
    small_links, large_links = split_topics_by_size(links)
    communities = _run_levels_per_topic(small_links, level=0).withColumnRenamed(
        "node", "word"
    )
    return (
        communities
        if large_links is None
        else communities.unionByName(_coarsen(materialize(large_links)))
    )


def _coarsen(links: DataFrame | None) -> DataFrame:
    membership = links.selectExpr("topic", "node AS word", "node").distinct()
    level = 0
    while links is not None:
        assignments = _local_moving_distributed(links, level)
        level = level + 1
        small_links, links = split_topics_by_size(
            _merge_communities(links, assignments)
        )
        membership = materialize(
            _relabel_nodes(
                _relabel_nodes(membership, assignments, "node"),
                _run_levels_per_topic(small_links, level),
                "node",
            )
        )
    labels = membership.groupBy("topic", "node").agg(F.min("word").alias("community"))
    return join_summary(membership, labels, ["topic", "node"]).drop("node")


def _relabel_nodes(df: DataFrame, assignments: DataFrame, node_col: str) -> DataFrame:
    """Replace each node in ``node_col`` with its community from ``assignments``. Unmatched nodes are unchanged."""
    mapping_df = assignments.select("topic", col("node").alias(node_col), "community")
    joined_df = join_summary(df, mapping_df, ["topic", node_col], "left")
    return joined_df.withColumn(node_col, coalesce("community", node_col)).drop(
        "community"
    )


def _merge_communities(links: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate each community into one node, keeping only topics with at least one multi-node community."""
    multi_node_communities = (
        assignments.groupBy("topic", "community").count().where(col("count") > 1)
    )
    links = join_summary(
        links, multi_node_communities.select("topic").distinct(), ["topic"], "left_semi"
    )
    relabeled_links = _relabel_nodes(
        _relabel_nodes(links, assignments, "node"), assignments, "other"
    )
    return materialize(
        relabeled_links.groupBy("topic", "node", "other").agg(
            F.sum("weight").alias("weight")
        )
    )


def _local_moving_distributed(links: DataFrame, level: int) -> DataFrame:
    """Run one level's local moving phase for all large topics and return (topic, node, community)."""

    def is_source(community_col: str, sweep: int) -> Column:
        return md5(concat(community_col, lit(f" {level} {sweep}"))) < "8"

    strengths = links.groupBy("topic", "node").agg(
        F.sum("weight").cast("double").alias("strength")
    )
    total_weights = links.groupBy("topic").agg(F.sum("weight").alias("total"))
    nodes = checkpoint(
        join_summary(strengths, total_weights, ["topic"]).withColumn(
            "community", col("node")
        )
    )
    for sweep in range(MAX_SWEEPS):
        best_moves = materialize(_find_best_moves(links.where("node != other"), nodes))
        topic_gains = best_moves.groupBy("topic").agg(F.sum("gain").alias("open_gain"))
        unconverged_topics = checkpoint(topic_gains.where(col("open_gain") > MIN_GAIN))
        if unconverged_topics.isEmpty():
            break
        should_move = (
            expr("open_gain > 0 AND gain > 0")
            & is_source("community", sweep)
            & ~is_source("target", sweep)
        )
        updated_nodes = join_summary(best_moves, unconverged_topics, ["topic"], "left")
        updated_nodes = updated_nodes.withColumn(
            "community", when(should_move, col("target")).otherwise(col("community"))
        )
        nodes = updated_nodes.select(nodes.columns)
    return nodes.select("topic", "node", "community")


def _find_best_moves(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each node's best neighboring community as ``target`` and the modularity ``gain`` of moving to it."""
    community_strengths = nodes.groupBy("topic", "community").agg(
        F.sum("strength").alias("mass")
    )
    nodes = checkpoint(join_summary(nodes, community_strengths, ["topic", "community"]))
    neighbors = nodes.selectExpr(
        "topic", "node AS other", "community AS target", "mass AS target_mass"
    )
    node_community_weights = (
        join_summary(links, neighbors, ["topic", "other"])
        .groupBy("topic", "node", "target", "target_mass")
        .agg(F.sum("weight").alias("pull"))
    )
    move_score_sql = (
        "if(target = community, NULL, pull - strength * target_mass / total)"
    )
    best_targets = (
        join_summary(node_community_weights, nodes.drop("mass"), ["topic", "node"])
        .groupBy("topic", "node")
        .agg(
            expr(
                f"max(named_struct('appeal', {move_score_sql}, 'target', target)) AS best"
            ),
            expr("sum(if(target = community, pull, 0)) AS own_pull"),
        )
    )
    stay_score_sql = "own_pull - strength * (mass - strength) / total"
    gain = expr(
        f"ceil(greatest(best.appeal - ({stay_score_sql}), 0) * {2 * _BILLION}D / total)"
    )
    best_moves = nodes.join(best_targets, ["topic", "node"], "left")
    return best_moves.withColumns({"target": col("best.target"), "gain": gain})


def _run_levels_per_topic(links: DataFrame, level: int) -> DataFrame:
    """Run Louvain from ``level`` onward in one task per small topic, labeling communities by their smallest node."""

    def run_louvain(pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints, node_names = pd.factorize(
            pd.concat([pdf["node"], pdf["other"]]), sort=True
        )
        graph = pd.DataFrame(
            {
                "node": endpoints[: len(pdf)],
                "other": endpoints[len(pdf) :],
                "weight": pdf["weight"],
            }
        )
        membership = np.arange(len(node_names))
        for current_level in count(level):
            assignments = _local_moving_in_memory(graph, node_names, current_level)
            if len(set(assignments[membership])) == len(set(membership)):
                labels = pd.Series(node_names).groupby(membership).transform("min")
                return pd.DataFrame(
                    {
                        "topic": pdf["topic"].iloc[0],
                        "node": node_names,
                        "community": labels,
                    }
                )
            membership = assignments[membership]
            relabeled_graph = graph.assign(
                node=assignments[graph["node"]], other=assignments[graph["other"]]
            )
            graph = relabeled_graph.groupby(["node", "other"], as_index=False).sum()

    return per_topic(links, run_louvain, "topic string, node string, community string")


def _local_moving_in_memory(
    graph: pd.DataFrame, node_names: pd.Index, level: int
) -> np.ndarray:
    """In-memory ``_local_moving_distributed`` for one graph whose nodes are indices into the sorted ``node_names``."""
    n_nodes = len(node_names)
    total_weight = graph["weight"].sum()
    assignments = np.arange(n_nodes)
    strength = np.bincount(graph["node"], graph["weight"], n_nodes)
    src, dst, weights = graph.query("node != other").to_numpy().T
    for sweep in range(MAX_SWEEPS):
        community_strength = np.bincount(assignments, strength, n_nodes)
        pair_keys, pair_indices = np.unique(
            src * n_nodes + assignments[dst], return_inverse=True
        )
        (node, target), pair_weight = np.divmod(pair_keys, n_nodes), np.bincount(
            pair_indices, weights
        )
        is_external = target != assignments[node]
        stay_score = (
            np.bincount(node[~is_external], pair_weight[~is_external], n_nodes)
            - strength * (community_strength[assignments] - strength) / total_weight
        )
        move_score = (
            pair_weight - strength[node] * community_strength[target] / total_weight
        )

        candidate_moves = pd.DataFrame(
            {"node": node, "appeal": move_score, "target": target}
        )[is_external]
        best_moves = candidate_moves.sort_values(["appeal", "target"]).drop_duplicates(
            "node", keep="last"
        )
        node, move_score, target = (
            best_moves[column].to_numpy() for column in best_moves
        )
        gain = np.ceil(
            np.maximum(move_score - stay_score[node], 0) * (2 * _BILLION) / total_weight
        )
        if gain.sum() <= MIN_GAIN:
            break
        is_source = np.zeros(n_nodes, bool)
        for community in np.flatnonzero(community_strength):
            is_source[community] = (
                hashlib.md5(
                    f"{node_names[community]} {level} {sweep}".encode()
                ).hexdigest()
                < "8"
            )
        should_move = (gain > 0) & is_source[assignments[node]] & ~is_source[target]
        assignments[node[should_move]] = target[should_move]
    return assignments
