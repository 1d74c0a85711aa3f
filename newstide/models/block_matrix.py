"""The document-term matrix partitioned into blocks of items, for iterative models.

Joining a model to the matrix cell by cell shuffles a term's values once per item containing the term.
Here they are shuffled once per block containing it. A larger matrix has more blocks, not larger ones.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, explode, expr, lit, size

from newstide.operators.joins import null_safe_join, join_summary
from newstide.operators.ordering import ROW, sort_into_blocks
from newstide.session import checkpoint, materialize, compute_num_partitions

CELLS_PER_BLOCK = 1_500_000

# Blocks are hash-partitioned, so extra partitions are needed for most blocks to get their own task.
_TASKS_PER_BLOCK = 2


@dataclass(frozen=True)
class BlockMatrix:
    """A matrix with integer term IDs (``number``), unique across topics and ordered by term within a topic.

    ``rows`` (block, item, id_link, topic, numbers, tfs) has one row per bag of words; ``item`` is a zero-based
    index of the distinct (id_link, topic) pairs in a block. ``terms`` holds (topic, term, number, n_holders), and
    ``block_terms`` holds (block, topic, number, rarity) for the terms in each block, where ``rarity`` is the IDF.
    """

    rows: DataFrame
    terms: DataFrame
    block_terms: DataFrame
    n_tasks: int

    @classmethod
    def from_bags(cls, bags: DataFrame) -> "BlockMatrix":
        bags = checkpoint(
            bags.selectExpr("id_link", "topic", "bag.term AS terms", "bag.tf AS tfs")
        )
        topic_sizes_df = checkpoint(
            bags.groupBy("topic").agg(
                expr("count(*) n_items"), expr("sum(size(terms)) n_cells")
            )
        )
        n_blocks = compute_num_partitions(
            bags.sparkSession,
            topic_sizes_df.agg(F.sum("n_cells")).first()[0] or 0,
            CELLS_PER_BLOCK,
        )
        n_tasks = n_blocks * _TASKS_PER_BLOCK
        bags = bags.withColumn(
            "block", expr(f"pmod(xxhash64(id_link), {n_blocks})")
        ).repartition(n_tasks, "block")

        cells_df = bags.select("block", "topic", explode("terms").alias("term"))
        block_terms_df = checkpoint(cells_df.groupBy("block", "topic", "term").count())
        doc_freq_df = block_terms_df.groupBy("topic", "term").agg(
            F.sum("count").alias("n_holders")
        )
        terms_df = sort_into_blocks(doc_freq_df, ["topic", "term"]).selectExpr(
            "topic", "term", f"{ROW} AS number", "n_holders"
        )
        block_terms_df = join_summary(
            null_safe_join(block_terms_df, terms_df.hint("merge"), ["topic", "term"]),
            topic_sizes_df,
            ["topic"],
        )
        block_terms_df = materialize(
            block_terms_df.selectExpr(
                "block", "topic", "term", "number", "ln(1 + n_items / n_holders) rarity"
            )
        )

        bags = bags.withColumn(
            "item",
            dense_rank().over(Window.partitionBy("block").orderBy("id_link", "topic"))
            - 1,
        )
        schema = (
            bags.drop("terms")
            .withColumn("numbers", lit(None).cast("array<bigint>"))
            .schema
        )
        cogrouped = bags.groupBy("block").cogroup(
            block_terms_df.drop("rarity").repartition(n_tasks, "block").groupBy("block")
        )
        return cls(
            checkpoint(cogrouped.applyInArrow(_index_terms, schema)),
            terms_df,
            block_terms_df.drop("term"),
            n_tasks,
        )

    def per_block(
        self,
        model_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's rows and terms, after left-joining the terms to ``model_df`` on ``number``."""
        terms = self.block_terms.join(model_df.hint("merge"), "number", "left")
        rows = self.rows.where(size("numbers") > 0)
        rows, terms = (
            df.repartition(self.n_tasks, "block").groupBy("block")
            for df in (rows, terms)
        )
        return rows.cogroup(terms).applyInArrow(func, schema)


def block_tfidf_entries(
    rows: pa.Table, terms: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's entries in COO format: item indices, indices into ``terms``, and TF-IDF weights."""
    item_indices = np.repeat(
        rows["item"].to_numpy(), pc.list_value_length(rows["numbers"]).to_numpy()
    )
    term_indices = pc.index_in(
        pc.list_flatten(rows["numbers"]), terms["number"]
    ).to_numpy()
    return (
        item_indices,
        term_indices,
        pc.list_flatten(rows["tfs"]).to_numpy()
        * terms["rarity"].to_numpy()[term_indices],
    )


def _index_terms(bags: pa.Table, held: pa.Table) -> pa.Table:
    def first_index(values: pa.Array, column: str) -> np.ndarray:
        return pc.index_in(values, held[column]).to_numpy().astype("int64")

    lengths = pc.list_value_length(bags["terms"]).fill_null(0).to_numpy()
    topic_indices = np.repeat(
        first_index(bags["topic"].filter(lengths > 0), "topic"), lengths[lengths > 0]
    )
    lookup_keys = topic_indices * len(held) + first_index(
        pc.list_flatten(bags["terms"]), "term"
    )
    key_index = pd.Index(
        first_index(held["topic"], "topic") * len(held)
        + first_index(held["term"], "term")
    )
    term_ids = held["number"].to_numpy()[key_index.get_indexer(lookup_keys)]
    offsets = np.r_[0, lengths.cumsum()].astype("int32")
    return bags.drop_columns("terms").append_column(
        "numbers", pa.ListArray.from_arrays(offsets, term_ids)
    )
