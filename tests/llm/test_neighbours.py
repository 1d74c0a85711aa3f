import math

import numpy as np

from newstide.llm import neighbours
from newstide.llm.neighbours import ProductQuantiser, build_multi_index
from tests.comparison import assert_rows_equal, collect_rows
from tests.frames import create_df
from tests.llm.brute_force import find_exact_neighbours, compute_recall


def create_vectors_df(spark, rows):
    return create_df(
        spark,
        "vec_id long, embedding array<float>, cell string",
        [(*row, "clashes") for row in rows],
    )


def test_walk_visits_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    quantiser = ProductQuantiser(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    vector = rng.normal(size=5)
    first_distances, second_distances = quantiser.distances(vector[None])
    assert (
        list(quantiser.walk(vector))
        == np.argsort(
            np.add.outer(first_distances[0], second_distances[0]).ravel()
        ).tolist()
    )


def test_calibrated_budget_is_small_and_gives_high_recall_on_held_out_queries(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(40, 16)).repeat(100, axis=0)
        + 0.5 * rng.normal(size=(4000, 16))
    ).astype("f")
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_multi_index(vectors_df, sample_size=1000)
    budget = index.budget_for(vectors_df.filter("vec_id % 20 = 1"), k=5)
    assert index.cell_sizes.sum() == 4000 and budget < 800
    actual = collect_rows(
        index.search(vectors_df.filter("vec_id % 20 = 0"), k=5, budget=budget)
    )
    assert (
        compute_recall(actual, find_exact_neighbours(matrix, range(0, 4000, 20))) >= 0.9
    )


def test_full_budget_search_is_exact_when_duplicates_span_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_SHARD", 7 * 30)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 10)
    matrix = np.random.default_rng(2).normal(size=(300, 7)).astype("f")
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = build_multi_index(vectors_df).search(
        vectors_df.filter("vec_id % 10 = 0"), k=5, budget=300
    )
    assert_rows_equal(result_df, find_exact_neighbours(matrix, range(0, 300, 10)))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (2, [3.0, 4.0])]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = create_vectors_df(
        spark,
        [*valid_rows, *enumerate(invalid_embeddings, start=10), (None, [1.0, 1.0])],
    )
    assert_rows_equal(
        build_multi_index(vectors_df).search(vectors_df, k=5),
        [(1, 1, 2, 0.6), (2, 1, 1, 0.6)],
    )


def test_empty_tables(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [2.0])])
    assert build_multi_index(empty_df).search(single_row_df, k=5).count() == 0
    assert build_multi_index(single_row_df).search(empty_df, k=5).count() == 0
