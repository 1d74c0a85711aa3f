"""Brute-force reference implementations of the operators, shared by several test modules."""

from itertools import combinations

import numpy as np

from tests.llm.corpora import split_words


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def brute_force_duplicate_groups(rows, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            hash(tuple(words[i : i + 5]))
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
    edges = []
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            intersection_size = len(a & b)
            edges += [(id_a, id_b)] * (
                100 * intersection_size
                >= threshold_pct * (len(a) + len(b) - intersection_size)
            )
    component_ids = find_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def find_exact_neighbours(vectors, query_ids, k=5):
    vectors = vectors.astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    for query_id in query_ids:
        similarities = (vectors * vectors[query_id]).sum(axis=1) / (
            norms * norms[query_id]
        )
        top_k = [
            vec_id
            for vec_id in np.argsort(-similarities, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(similarities[vec_id]))
            for rank, vec_id in enumerate(top_k, start=1)
        )


def compute_recall(retrieved, ground_truth):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in retrieved}
    ) / len(expected_pairs)
