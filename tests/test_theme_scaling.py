"""Tests for block-partitioned theme model training, using synthetic bags of words."""

import random
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from newstide.models import block_matrix, themes
from tests.comparison import assert_rows_equal
from tests.frames import create_df

BAGS_SCHEMA = "id_link bigint, topic string, bag array<struct<term:string,tf:bigint>>"


def create_bags_df(spark, rows):
    return create_df(
        spark,
        BAGS_SCHEMA,
        [(item_id, topic, sorted(bag.items())) for item_id, topic, bag in rows],
    )


def test_block_matrix_bounds_block_size_and_deduplicates_terms_per_block(
    spark, monkeypatch
):
    monkeypatch.setattr(block_matrix, "CELLS_PER_BLOCK", 100)
    rows = [
        (n, [None, "", "a"][n % 3], {"all": 1, f"w{n % 2}": n}) for n in range(1, 1_001)
    ]
    matrix = block_matrix.BlockMatrix.from_bags(
        create_bags_df(spark, [*rows, (0, "b", {})])
    )
    block_sizes = matrix.rows.groupBy("block").agg(F.sum(F.size("numbers"))).collect()
    assert max(size for _, size in block_sizes) <= 150
    assert matrix.block_terms.count() <= 9 * len(block_sizes)

    terms_by_id = {row.number: (row.topic, row.term) for row in matrix.terms.collect()}
    cells = [
        (row.id_link, *terms_by_id[term_id], tf)
        for row in matrix.rows.collect()
        for term_id, tf in zip(row.numbers, row.tfs)
    ]
    assert_rows_equal(
        cells,
        [
            (item_id, topic, *cell)
            for item_id, topic, bag in rows
            for cell in bag.items()
        ],
    )


def test_blockwise_iteration_matches_dense_numpy_reference(spark):
    rng = random.Random(5)
    tfs = np.array(
        [[rng.choice([0, 0, 1, 2]) for _ in range(5)] + [1] for _ in range(40)]
    )
    rows = [
        (
            item_id,
            None,
            {f"w{term_index}": int(tf) for term_index, tf in enumerate(row) if tf},
        )
        for item_id, row in enumerate(tfs)
    ]
    matrix = block_matrix.BlockMatrix.from_bags(create_bags_df(spark, rows))
    matrix = replace(matrix, rows=matrix.rows.withColumn("lent_to", lit(0)))
    term_ids = [row.number for row in matrix.terms.orderBy("term").collect()]
    assert term_ids == sorted(term_ids)
    initial_weights = [[rng.random(), rng.random()] for _ in term_ids]
    weights_df = create_df(
        spark,
        "number bigint, a double, b double",
        [(term_id, *row) for term_id, row in zip(term_ids, initial_weights)],
    )

    tfidf = tfs * np.log1p(len(tfs) / (tfs > 0).sum(axis=0))
    memberships = (tfidf @ initial_weights) ** 2
    memberships /= memberships.sum(axis=1, keepdims=True)
    expected_weights = (
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    ).T @ memberships
    expected_weights /= np.linalg.norm(expected_weights, axis=0)
    expected_memberships = [
        (item_id, None, *row) for item_id, row in enumerate(memberships.tolist())
    ]
    assert_rows_equal(
        themes._compute_item_memberships(matrix, weights_df, ["a", "b"]),
        expected_memberships,
    )
    assert_rows_equal(
        themes._update_term_weights(matrix, weights_df, ["a", "b"]),
        zip(term_ids, *expected_weights.T.tolist()),
    )
