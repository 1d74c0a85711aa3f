"""Test the graph algorithms against dense linear algebra and sequential reference implementations."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from newstide.graph.communities import detect_communities
from newstide.graph.components import find_connected_components
from newstide.graph.pagerank import pagerank
from newstide.plans import pairs
from newstide.session import checkpoint
from tests.comparison import assert_rows_equal, connect, get_query_plan
from tests.frames import create_df

EDGES_SCHEMA = "topic string, word1 string, word2 string, weight bigint"


def generate_edges():
    """Generate three graphs: linked cliques; a disjoint star, edge and long chain; and a single edge."""
    rng = random.Random(3)
    words = rng.sample([f"w{index:02d}" for index in range(60)], 60)
    cliques = [
        pair
        for start in range(0, 60, 6)
        for pair in combinations(words[start : start + 6], 2)
    ]
    graphs = {
        "cliques": cliques + list(pairwise(words[::6])),
        "sparse": [
            *((words[0], word) for word in words[1:20]),
            words[20:22],
            *pairwise(words[22:]),
        ],
        "": [("a", "b")],
    }
    return [
        (topic, *sorted(pair), rng.randint(2, 5))
        for topic, graph in graphs.items()
        for pair in graph
    ]


@pytest.fixture(scope="module")
def sample_edges(sample_dir):
    with connect(sample_dir) as connection:
        return connection.sql(pairs.WORD_GRAPH_EDGES_SQL).fetchall()


def build_adjacency_matrices(edges):
    """Yield each topic with its sorted words and symmetric weighted adjacency matrix."""
    for topic in {edge[0] for edge in edges}:
        topic_edges = [edge[1:] for edge in edges if edge[0] == topic]
        words = sorted({word for edge in topic_edges for word in edge[:2]})
        word_index = {word: index for index, word in enumerate(words)}
        weights = np.zeros((len(words), len(words)))
        for src, dst, weight in topic_edges:
            weights[word_index[src], word_index[dst]] = weights[
                word_index[dst], word_index[src]
            ] = weight
        yield topic, words, weights


def compute_reachability(weights):
    reachable = (weights + np.eye(len(weights)) > 0).astype(float)
    for _ in range(len(weights).bit_length()):
        reachable = (reachable @ reachable > 0).astype(float)
    return reachable > 0


def compute_modularity(weights, labels):
    strength = weights.sum(axis=1)
    same_community = np.equal.outer(labels, labels)
    return (
        np.sum(
            (weights - np.outer(strength, strength) / weights.sum()) * same_community
        )
        / weights.sum()
    )


def sequential_louvain(weights):
    labels = np.arange(len(weights))
    strength = weights.sum(axis=1)
    moved = True
    modularity_matrix = weights - np.outer(strength, strength) / weights.sum()
    np.fill_diagonal(modularity_matrix, 0)
    while moved:
        moved = False
        for node in range(len(weights)):
            gains = np.bincount(labels, modularity_matrix[node])
            if gains.max() > gains[labels[node]] + 1e-9:
                labels[node], moved = gains.argmax(), True
    labels = np.unique(labels, return_inverse=True)[1]
    if labels.max() + 1 == len(weights):
        return labels
    membership = np.eye(labels.max() + 1)[labels]
    return sequential_louvain(membership.T @ weights @ membership)[labels]


def check_pagerank(result_df, edges):
    actual = {
        (row.topic, row.word): (row.strength, row.score) for row in result_df.collect()
    }
    for topic, words, weights in build_adjacency_matrices(edges):
        n_nodes = len(words)
        strength = weights.sum(axis=0)
        scores = np.linalg.solve(
            np.eye(n_nodes) - 0.85 * weights / strength,
            np.full(n_nodes, 0.15 / n_nodes),
        )
        topic_results = [actual.pop((topic, word)) for word in words]
        np.testing.assert_allclose(topic_results, np.c_[strength, scores], rtol=1e-7)
    assert not actual


def check_communities(result_df, edges):
    actual = {(row.topic, row.word): row.community for row in result_df.collect()}
    for topic, words, weights in build_adjacency_matrices(edges):
        labels = np.array([words.index(actual.pop((topic, word))) for word in words])
        assert all(label == np.argmax(labels == label) for label in labels)
        assert compute_reachability(weights)[np.arange(len(words)), labels].all()
        assert (
            compute_modularity(weights, labels)
            >= compute_modularity(weights, sequential_louvain(weights)) - 0.03
        )
    assert not actual


def test_pagerank_matches_closed_form_solution(spark, either_size):
    check_pagerank(
        pagerank(create_df(spark, EDGES_SCHEMA, generate_edges())), generate_edges()
    )


def test_pagerank_on_sample_titles_with_small_and_large_topics(
    spark, sample_dir, sample_edges, monkeypatch
):
    monkeypatch.setattr("newstide.graph.word_graph.EDGES_PER_TASK", 2_000)
    check_pagerank(pairs.word_graph_pagerank(spark, sample_dir), sample_edges)


def test_connected_components_handle_long_chains(spark, either_size):
    expected = [
        (topic, word, words[reachable.argmax()], int(reachable.sum()))
        for topic, words, weights in build_adjacency_matrices(generate_edges())
        for word, reachable in zip(words, compute_reachability(weights))
    ]
    assert_rows_equal(
        find_connected_components(create_df(spark, EDGES_SCHEMA, generate_edges())),
        expected,
    )


def test_community_detection_on_sample_titles(spark, sample_dir, sample_edges):
    check_communities(pairs.word_graph_communities(spark, sample_dir), sample_edges)


def test_communities_are_independent_of_edges_per_task(
    spark, sample_edges, monkeypatch
):
    edges = sample_edges + generate_edges()
    baseline_df = detect_communities(create_df(spark, EDGES_SCHEMA, edges))
    check_communities(baseline_df, edges)
    monkeypatch.setattr("newstide.graph.word_graph.EDGES_PER_TASK", 500)
    assert_rows_equal(
        detect_communities(create_df(spark, EDGES_SCHEMA, edges)), baseline_df.collect()
    )


@pytest.mark.parametrize("rows_per_task", [5, 1_000])
def test_pagerank_iterations_do_not_broadcast_scores(spark, monkeypatch, rows_per_task):
    def checkpoint_and_record_plan(df):
        checkpointed_df = checkpoint(df)
        plans.append(get_query_plan(df))
        return checkpointed_df

    plans = []
    edges = [("clique", *pair, 2) for pair in combinations("abcdefg", 2)]
    monkeypatch.setattr("newstide.graph.word_graph.EDGES_PER_TASK", 5)
    monkeypatch.setattr("newstide.operators.joins.ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(
        "newstide.graph.pagerank.checkpoint", checkpoint_and_record_plan
    )
    check_pagerank(pagerank(create_df(spark, EDGES_SCHEMA, edges)), edges)
    join_strategies = {
        name
        for plan in plans
        if "partial_sum" in plan
        for name in re.findall(r"(\w+)Join.*Inner", plan)
    }
    assert join_strategies == {"ShuffledHash"}
