"""Skew-resistant ranks and running totals within groups of any size.

A plain window sends each group to one task. Here the rows are range-partitioned by group and sort
order into evenly sized blocks, so a large group spans many blocks and small groups share one.
Each block is then processed independently and adjusted by an offset from the group's earlier blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from newstide.functions.arrays import ColumnOrName
from newstide.operators.joins import fits_broadcast, null_safe_join
from newstide.session import checkpoint

BLOCK, ROW = "_block", "_row"


def sort_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], n_blocks: int | None = None
) -> DataFrame:
    """Sort into ``n_blocks`` range partitions. By default, the session config determines the partition count."""
    if n_blocks is None:
        return rows.orderBy(*order)
    return rows.repartitionByRange(n_blocks, *order).sortWithinPartitions(*order)


def sort_into_blocks(
    rows: DataFrame, order: Sequence[ColumnOrName], n_blocks: int | None = None
) -> DataFrame:
    """Sort and checkpoint the rows, adding a block id and a row id that is consecutive within each block.

    Rows that tie in ``order`` share a block, so it should end with a unique tiebreaker column.
    Without ``n_blocks``, the session config determines the number of blocks.
    """
    position_columns = {BLOCK: spark_partition_id(), ROW: monotonically_increasing_id()}
    return checkpoint(sort_rows(rows, order, n_blocks).withColumns(position_columns))


def add_row_numbers_from_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    name: str,
    start: int = 1,
    fixed_groups: bool = False,
) -> DataFrame:
    """Add per-group row numbers to a ``sort_into_blocks`` result whose sort order begins with ``keys``.

    There is one offset per group and block. Set ``fixed_groups`` if the number of groups doesn't depend
    on the data: the offsets are then always broadcast, which preserves row order. If the offsets are too
    large to broadcast, a window numbers each group within its block, and only groups that started in an
    earlier block are offset.
    """
    run_keys = [*keys, BLOCK]
    runs = blocks.groupBy(run_keys).agg(
        F.min(ROW).alias("_first"), count("*").alias("_size")
    )
    offset = F.sum("_size").over(Window.partitionBy(*keys).orderBy(BLOCK)) - col(
        "_size"
    )
    runs = runs.select(*run_keys, "_first", offset.alias("_earlier"))
    runs = runs if fixed_groups else checkpoint(runs)
    if fixed_groups or fits_broadcast(runs):
        indexed = null_safe_join(blocks, broadcast(runs), run_keys).withColumn(
            "_place", col(ROW) - col("_first")
        )
    else:
        repartitioned = blocks.repartition(
            max(blocks.rdd.getNumPartitions(), 1), *run_keys
        )
        indexed = repartitioned.withColumn(
            "_place",
            row_number().over(Window.partitionBy(run_keys[::-1]).orderBy(ROW)) - 1,
        )
        indexed = null_safe_join(
            indexed, broadcast(runs.filter("_earlier > 0")), run_keys, "left"
        ).fillna(0, "_earlier")
    numbered = indexed.withColumn(name, start + col("_earlier") + col("_place"))
    return numbered.drop(BLOCK, ROW, "_first", "_earlier", "_place")


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Add the column ``name`` with consecutive row numbers per group, sorted by ``order``."""
    return add_row_numbers_from_blocks(
        sort_into_blocks(rows, [*keys, *order]), keys, name, start
    )


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add a running total and a group total for each of ``value_columns``, which must be non-null.

    ``<column>_so_far`` sums up to and including the current row, and ``<column>_total`` sums the whole group.
    """
    blocks = sort_into_blocks(rows, [*keys, *order])
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = Window.partitionBy(BLOCK, *keys)
    cumulative_window = block_window.orderBy(ROW).rowsBetween(
        Window.unboundedPreceding, 0
    )

    offsets, sums = {}, {}
    for column in value_columns:
        preceding_col = f"_{column}_before"
        other_blocks_col = f"_{column}_elsewhere"
        offsets[preceding_col] = F.sum(column).over(preceding_blocks)
        offsets[other_blocks_col] = F.sum(column).over(group_window) - col(column)
        sums[f"{column}_so_far"] = F.sum(column).over(cumulative_window) + coalesce(
            preceding_col, lit(0)
        )
        sums[f"{column}_total"] = F.sum(column).over(block_window) + coalesce(
            other_blocks_col, lit(0)
        )

    # Only a block's first and last groups can span other blocks, so this has at most two rows per block.
    block_offsets = (
        blocks.groupBy(*keys, BLOCK)
        .agg(*(F.sum(column).alias(column) for column in value_columns))
        .withColumns({**offsets, "_runs": count("*").over(group_window)})
        .filter(col("_runs") > 1)
        .select(*keys, BLOCK, *offsets)
    )
    joined = null_safe_join(blocks, broadcast(block_offsets), [*keys, BLOCK], "left")
    return joined.withColumns(sums).drop(BLOCK, ROW, *offsets)


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark's window group limit keeps each input partition's top ``k`` before the shuffle, so no task
    receives all of a large group. It only applies up to a threshold; above that, rows are numbered in blocks.
    """
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if keys and k <= int(threshold):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn("rank", rank).filter(col("rank") <= k)
    ranked = add_row_numbers(rows, keys, order, "rank").filter(col("rank") <= k)
    return ranked.withColumn("rank", col("rank").cast("int"))
