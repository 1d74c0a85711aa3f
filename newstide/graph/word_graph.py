"""Per-topic co-occurrence graphs of title words, stored together in one node table and one edge table."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, struct

from newstide.operators.joins import join_summary, split_by_group_size
from newstide.operators.ordering import BLOCK, ROW, sort_into_blocks
from newstide.operators.selection import filter_topic_not_null
from newstide.operators.word_sets import (
    build_baskets,
    pair_counts,
    pair_counts_with_word_support,
)
from newstide.session import checkpoint, get_shuffle_partitions

MIN_SHARED_TITLES = 2
EDGES_PER_TASK = 250_000


def build_title_edges(news: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Build (topic, word1, word2, weight) edges, weighted by the number of titles containing both words."""
    pairs = pair_counts(
        build_baskets(filter_topic_not_null(news), stop_words), MIN_SHARED_TITLES
    )
    return pairs.withColumnRenamed("n_both", "weight")


def build_strong_title_edges(
    news: DataFrame, stop_words: Collection[str], inverse_threshold: int = 10
) -> DataFrame:
    """Build the edges whose words' title sets have a Jaccard similarity of at least 1/``inverse_threshold``."""
    pairs = pair_counts_with_word_support(
        build_baskets(filter_topic_not_null(news), stop_words), MIN_SHARED_TITLES
    )
    return pairs.where(f"{inverse_threshold} * n_both >= n1 + n2 - n_both").select(
        "topic", "word1", "word2"
    )


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge twice, once in each direction."""
    forward_edge = struct(src_col, dst_col)
    reverse_edge = struct(col(dst_col).alias(src_col), col(src_col).alias(dst_col))
    other_cols = [
        column for column in edges.columns if column not in (src_col, dst_col)
    ]
    return edges.select(*other_cols, inline(array(forward_edge, reverse_edge)))


def split_topics_by_size(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split edges into those of small topics (at most ``EDGES_PER_TASK`` edges) and those of larger topics.

    Iterating on a small graph in a single task is much cheaper than shuffling on every iteration.
    """
    return split_by_group_size(checkpoint(edges), ["topic"], EDGES_PER_TASK)


def per_topic(
    small_edges: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply the pandas function ``func`` to each small topic returned by ``split_topics_by_size``."""
    partitioned_df = small_edges.repartition(
        get_shuffle_partitions(small_edges.sparkSession), "topic"
    )
    return partitioned_df.groupBy("topic").applyInPandas(func, schema)


def encode_edge_endpoints(edges: pd.DataFrame) -> tuple[np.ndarray, pd.Index]:
    """Return the edge endpoints as a (2, n_edges) array of word indices, along with the sorted vocabulary."""
    endpoints, words = pd.factorize(
        pd.concat([edges["word1"], edges["word2"]]), sort=True
    )
    return endpoints.reshape(2, -1), words


@dataclass(frozen=True)
class WordGraph:
    """A graph of ``nodes`` (topic, word, node, strength) and symmetric ``links`` (topic, node, other, weight).

    Node ids are unique across topics and follow word order within each topic.
    """

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "WordGraph":
        endpoints = edges.select(
            "topic", explode(array("word1", "word2")).alias("word"), "weight"
        )
        strengths = endpoints.groupBy("topic", "word").agg(
            F.sum("weight").alias("strength")
        )
        nodes = sort_into_blocks(strengths, ["topic", "word"])
        nodes = nodes.withColumnRenamed(ROW, "node").drop(BLOCK)
        for word_col, id_col in (("word1", "node"), ("word2", "other")):
            node_ids = nodes.select(
                "topic", col("word").alias(word_col), col("node").alias(id_col)
            )
            edges = join_summary(edges, node_ids, ["topic", word_col]).drop(word_col)
        return cls(nodes, checkpoint(symmetrize_edges(edges, "node", "other")))
