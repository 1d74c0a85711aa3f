"""Discover themes within each topic, processing all topics together.

Each theme is initialized from a seed term: one whose above-chance co-occurrence is stronger than that
of any similar term. Soft spherical k-means (Dhillon and Modha, 2001) on the full document-term matrix
then alternates between updating item memberships and term weights. Every step is a join, an aggregation
or a pass over blocks of items, so there is no limit on the number of terms or items.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
)

from newstide.graph.word_graph import symmetrize_edges
from newstide.models.block_matrix import BlockMatrix, block_tfidf_entries
from newstide.operators.joins import null_safe_join, join_summary
from newstide.operators.ordering import add_row_numbers, top_rows
from newstide.operators.word_sets import pair_association
from newstide.session import checkpoint, materialize

_MIN_SHARED_ITEMS = 2

# Two terms are similar if their above-chance co-occurrences reach this fraction of the rarer term's item count.
_SEED_SIMILARITY_THRESHOLD = 0.2


@dataclass(frozen=True)
class Themes:
    """Theme ``terms`` (topic, theme, term, weight, rank) and item ``mixes`` (id_link, topic, theme, share).

    Weights sum to 1 per theme and shares sum to 1 per item. Themes are numbered from 1 in descending
    order of seed strength. An item with no terms has a single row with a null theme.
    """

    terms: DataFrame
    mixes: DataFrame

    def save(self, path: str) -> None:
        self.terms.write.parquet(f"{path}/terms")
        self.mixes.write.parquet(f"{path}/mixes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Themes":
        return cls(
            spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/mixes")
        )

    def labelled_mixes(self, n_top: int = 8) -> DataFrame:
        """Return ``mixes`` joined with each theme's ``top_terms``."""
        sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
        top_by_theme = self.terms.filter(col("rank") <= n_top).groupBy("topic", "theme")
        return join_summary(
            self.mixes,
            top_by_theme.agg(sorted_terms.alias("top_terms")),
            ["topic", "theme"],
            "left",
        )


def discover_themes(
    bags: DataFrame, n_themes: int = 12, n_iterations: int = 3
) -> Themes:
    """Find up to ``n_themes`` themes per topic. Every term gets a weight and every non-empty item a mixture."""
    matrix = BlockMatrix.from_bags(bags)
    empty_items = matrix.rows.filter(size("tfs") == 0).selectExpr(
        "id_link", "topic", "int(NULL)", "1D"
    )
    seeds = materialize(_select_seed_terms(matrix, n_themes))
    rows = join_summary(
        matrix.rows, seeds.groupBy("topic").agg(count("*").alias("n_seeds")), ["topic"]
    )
    matrix = replace(
        matrix,
        rows=rows.withColumn("lent_to", expr("pmod(hash(id_link), n_seeds)")).drop(
            "n_seeds"
        ),
    )

    # During training, term weights and item memberships are in wide format, with one column per theme.
    theme_cols = [f"theme{number}" for number in range(1, n_themes + 1)]
    weights = seeds.selectExpr(
        "term AS number",
        *(f"double(rank = {n}) {name}" for n, name in enumerate(theme_cols, 1)),
    )
    for _ in range(n_iterations):
        weights = _update_term_weights(matrix, weights, theme_cols)

    mixes = _unpivot_themes(
        _compute_item_memberships(matrix, weights, theme_cols),
        ["id_link", "topic"],
        theme_cols,
        "share",
    )
    terms = _unpivot_themes(
        matrix.terms.join(weights.hint("merge"), "number"),
        ["topic", "term"],
        theme_cols,
        "weight",
    )
    totals = terms.groupBy("topic", "theme").agg(F.sum("weight").alias("total"))
    terms = join_summary(terms, totals, ["topic", "theme"])
    terms = terms.selectExpr("topic", "theme", "term", "weight / total AS weight")
    ranked = add_row_numbers(
        terms, ["topic", "theme"], [desc("weight"), "term"], "rank"
    )
    return Themes(ranked, mixes.union(empty_items))


def _select_seed_terms(matrix: BlockMatrix, n_themes: int) -> DataFrame:
    """Return each topic's strongest terms with their ``rank``, skipping any that are similar to a stronger term.

    Terms are represented by numeric IDs, which preserve sort order and make the pair table much smaller.
    """
    doc_freqs = matrix.terms.selectExpr("topic", "number AS term", "n_holders")
    pairs = pair_association(
        matrix.rows.selectExpr("topic", "numbers AS words"), _MIN_SHARED_ITEMS
    )
    pairs = pairs.filter("lift > 1").withColumn(
        "excess", expr("n_both * (1 - 1 / lift)")
    )
    edges = pairs.selectExpr(
        *(
            "topic",
            "word1 AS term",
            "word2 AS other",
            "excess * excess / (n1 + n2) AS affinity",
        ),
        f"excess >= {_SEED_SIMILARITY_THRESHOLD} * least(n1, n2) AS is_close",
    )
    edges = checkpoint(symmetrize_edges(edges, "term", "other"))
    strengths = checkpoint(
        edges.groupBy("topic", "term").agg(F.sum("affinity").alias("strength"))
    )
    neighbours = join_summary(
        edges.filter("is_close"),
        strengths.toDF("topic", "other", "strength"),
        ["topic", "other"],
    )
    neighbours = neighbours.groupBy("topic", "term").agg(
        expr("max(struct(strength, other AS term)) AS rival")
    )
    scored = null_safe_join(
        null_safe_join(doc_freqs, strengths, ["topic", "term"], "left"),
        neighbours,
        ["topic", "term"],
        "left",
    )
    local_maxima = scored.filter("rival IS NULL OR rival < struct(strength, term)")
    return top_rows(
        local_maxima, ["topic"], [desc("strength"), desc("n_holders"), "term"], n_themes
    )


def _compute_block_memberships(
    rows: pa.Table,
    terms: pa.Table,
    entries: tuple[np.ndarray, ...],
    theme_cols: list[str],
) -> np.ndarray:
    """Return a block's theme-by-item membership matrix, proportional to squared item-theme similarity.

    An item with zero similarity to every theme is assigned to its fallback theme (``lent_to``), so that
    its terms can pull related items into that theme.
    """
    item_indices, term_indices, values = entries
    weights = (terms[name].fill_null(0).to_numpy() for name in theme_cols)
    squared_similarity = np.square(
        [np.bincount(item_indices, values * weight[term_indices]) for weight in weights]
    )
    fallback = np.zeros_like(squared_similarity)
    total = squared_similarity.sum(axis=0)
    fallback[rows["lent_to"].to_numpy(), rows["item"].to_numpy()] = 1
    return np.divide(squared_similarity, total, out=fallback, where=total > 0)


def _compute_item_memberships(
    matrix: BlockMatrix, weights: DataFrame, theme_cols: list[str]
) -> DataFrame:
    """Return one row per item with its membership in each theme."""

    def process_block(rows: pa.Table, terms: pa.Table) -> pa.Table:
        item_indices, first_row_indices = np.unique(
            rows["item"].to_numpy(), return_index=True
        )
        memberships = _compute_block_memberships(
            rows, terms, block_tfidf_entries(rows, terms), theme_cols
        )[:, item_indices]
        return pa.table(
            [*rows.select(keys).take(first_row_indices).columns, *memberships],
            [*keys, *theme_cols],
        )

    keys = ["id_link", "topic"]
    return matrix.per_block(
        weights,
        process_block,
        _schema_with_themes(matrix.rows.select(keys), theme_cols),
    )


def _update_term_weights(
    matrix: BlockMatrix, weights: DataFrame, theme_cols: list[str]
) -> DataFrame:
    """Recompute each theme's centroid as the L2-normalized, membership-weighted sum of unit item vectors."""

    def process_block(rows: pa.Table, terms: pa.Table) -> pa.Table:
        item_indices, term_indices, values = entries = block_tfidf_entries(rows, terms)
        normalized = (
            values / np.sqrt(np.bincount(item_indices, values * values))[item_indices]
        )
        sums = (
            np.bincount(term_indices, membership[item_indices] * normalized)
            for membership in _compute_block_memberships(
                rows, terms, entries, theme_cols
            )
        )
        return pa.table([*terms.select(keys).columns, *sums], [*keys, *theme_cols])

    keys = ["topic", "number"]
    sums = matrix.per_block(
        weights,
        process_block,
        _schema_with_themes(matrix.block_terms.select(keys), theme_cols),
    )
    sums = materialize(
        sums.groupBy(keys).agg(*(F.sum(name).alias(name) for name in theme_cols))
    )
    norms = sums.groupBy("topic").agg(
        *(expr(f"sqrt(sum({name} * {name})) of_{name}") for name in theme_cols)
    )
    normalized_exprs = (
        f"coalesce(try_divide({name}, of_{name}), 0) AS {name}" for name in theme_cols
    )
    return join_summary(sums, norms, ["topic"]).selectExpr("number", *normalized_exprs)


def _schema_with_themes(keys_df: DataFrame, theme_cols: list[str]) -> str:
    """Return the DDL schema of ``keys_df`` plus one double column per theme."""
    return ", ".join(
        [*map(" ".join, keys_df.dtypes), *(f"{name} double" for name in theme_cols)]
    )


def _unpivot_themes(
    df: DataFrame, keys: list[str], theme_cols: list[str], value_col: str
) -> DataFrame:
    """Unpivot the theme columns into one row per theme, keeping only positive values."""
    exploded = df.select(
        *keys, posexplode(array(*theme_cols)).alias("theme", value_col)
    )
    return exploded.filter(col(value_col) > 0).withColumn("theme", col("theme") + 1)
