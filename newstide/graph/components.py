"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014).

Edges are rewired, preserving connectivity, until each component is a star centered on its smallest
word. This takes a logarithmic number of iterations regardless of graph diameter. Small topics are
instead processed in memory, each in a single task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from newstide.graph.word_graph import (
    symmetrize_edges,
    encode_edge_endpoints,
    per_topic,
    split_topics_by_size,
)
from newstide.operators.joins import join_summary
from newstide.session import checkpoint, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each word in (topic, word1, word2) edges with its ``component``'s smallest word and ``size``."""
    small_edges, large_edges = split_topics_by_size(edges)
    components = _find_components_per_topic(small_edges)
    return (
        components
        if large_edges is None
        else components.unionByName(_find_components_distributed(large_edges))
    )


def _find_components_per_topic(edges: DataFrame) -> DataFrame:
    def label_components(pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints, words = encode_edge_endpoints(pdf)
        parents = np.arange(len(words))
        while (parents[endpoints[0]] != parents[endpoints[1]]).any():
            np.minimum.at(
                parents, parents[endpoints].max(axis=0), parents[endpoints].min(axis=0)
            )
            while (parents != parents[parents]).any():
                parents = parents[parents]
        components = pd.DataFrame(
            {
                "word": words,
                "component": words[parents],
                "size": np.bincount(parents)[parents],
            }
        )
        return components.assign(topic=pdf["topic"].iloc[0])

    return per_topic(
        edges,
        label_components,
        "topic string, word string, component string, size bigint",
    )


def _find_components_distributed(edges: DataFrame) -> DataFrame:
    star_edges = edges.selectExpr(
        "topic", "greatest(word1, word2) AS word", "least(word1, word2) AS hub"
    )
    while not _is_star_forest(star_edges):
        star_edges = materialize(_small_star(checkpoint(_large_star(star_edges))))
    roots = star_edges.select("topic", col("hub").alias("word"), "hub").distinct()
    component_sizes = star_edges.groupBy("topic", "hub").agg(
        (count("*") + 1).alias("size")
    )
    membership = join_summary(
        star_edges.unionByName(roots), component_sizes, ["topic", "hub"]
    )
    return membership.withColumnRenamed("hub", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no word has multiple parents (``hub``), or both a parent and children."""
    edges_by_word = symmetrize_edges(edges, "word", "hub").groupBy("topic", "word")
    degrees = edges_by_word.agg(
        expr("count_if(hub < word) AS hubs"), expr("count(*) AS neighbours")
    )
    return degrees.where("hubs > 0 AND neighbours > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each word's larger neighbors to the minimum of that word and its neighbors."""
    min_neighbors = edges.groupBy("topic", col("word").alias("via")).agg(
        F.min("hub").alias("least")
    )
    joined_df = join_summary(
        edges.withColumnRenamed("hub", "via"), min_neighbors, ["topic", "via"], "left"
    )
    return joined_df.select(
        "topic", "word", coalesce("least", "via").alias("hub")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each word and its smaller neighbors to the minimum among them."""
    min_neighbors = edges.groupBy("topic", "word").agg(F.min("hub").alias("least"))
    joined_df = join_summary(edges, min_neighbors, ["topic", "word"])
    return joined_df.selectExpr(
        "topic", "if(hub = least, word, hub) word", "least hub"
    ).distinct()
