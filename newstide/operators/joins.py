"""Skew-resistant joins, for data in which one key accounts for a large share of the rows.

Joins are null-safe, because a missing topic or outlet is treated as its own group.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from newstide.session import checkpoint

BROADCAST_BYTES = 32 << 20
ROWS_PER_TASK = 500_000
_ROW_OVERHEAD_BYTES = 32
_ID_RANGES, _ID_CELLS = 16, 4096


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` fit in ``BROADCAST_BYTES``. This scans them, so they should be cheap to read."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 8 * len(rows.columns)}L"] + [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in rows.schema
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType))
    ]
    return (
        rows.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if their measured size is within the threshold."""
    rows = checkpoint(rows)
    return broadcast(rows) if fits_broadcast(rows) else rows


def build_id_filter(
    rows: DataFrame, column: str = "id_link"
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the ids in ``rows``.

    A few range predicates covering the ids are pushed down to the scan, which skips row groups outside
    them, so one old id among new ones doesn't force a read of everything in between. If the id count is
    small enough, the ids are broadcast to avoid shuffling the table.
    """
    ids = checkpoint(rows.select(column).dropna().distinct())
    n_ids, min_id, max_id = ids.agg(count("*"), F.min(column), F.max(column)).first()
    if n_ids == 0:
        return lambda table: table.filter("false")
    bucket = expr(f"{column} DIV {(max_id - min_id) // _ID_CELLS + 1}").alias("cell")
    id_ranges = sorted(
        ids.groupBy(bucket).agg(F.min(column), F.max(column)).drop("cell").collect()
    )
    predicate = " OR ".join(
        f"{column} >= {low}L AND {column} <= {high}L"
        for low, high in _merge_ranges(id_ranges)
    )
    if n_ids * (_ROW_OVERHEAD_BYTES + 8) <= BROADCAST_BYTES:
        ids = broadcast(ids)
    return lambda table: table.filter(predicate).join(ids, column, "left_semi")


def _merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``_ID_RANGES`` ranges, preserving the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = [0, *sorted(indices_by_gap[: _ID_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(boundaries)
    ]


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key summary, such as a vocabulary or group statistics, to a large DataFrame.

    A small summary is broadcast to avoid shuffling ``rows``. A large one falls back to a salted
    join, which reads ``rows`` twice; checkpoint them first if they are expensive to compute.
    """
    summary = checkpoint(summary)
    if fits_broadcast(summary):
        return null_safe_join(rows, broadcast(summary), keys, how)
    return join_salted(rows, summary, keys, how)


def join_salted(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a large ``table`` with few rows per key, salting hot keys to spread them across tasks."""
    return SaltedRows(rows, keys).join(table, how)


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], limit: int, size: Column | int = 1
) -> DataFrame | None:
    """Return the keys whose total ``size`` exceeds ``limit`` and the ``_tasks`` each needs, or ``None``."""
    n_tasks = ceil(F.sum(lit(size)) / limit).cast("int").alias("_tasks")
    hot_keys = checkpoint(rows.groupBy(*keys).agg(n_tasks).filter(col("_tasks") > 1))
    if hot_keys.isEmpty():
        return None
    return broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int, size: Column | int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups whose total ``size`` is at most ``limit`` and groups that exceed it.

    The second result is ``None`` if no group exceeds the limit.
    """
    hot_keys = _find_hot_keys(rows, keys, limit, size)
    if hot_keys is None:
        return rows, None
    hot_keys = hot_keys.select(*keys)
    return join_summary(rows, hot_keys, keys, "left_anti"), join_summary(
        rows, hot_keys, keys, "left_semi"
    )


class SaltedRows:
    """The skewed side of a salted join, with hot keys detected once and reused across joins.

    A key is hot if it has more than ``ROWS_PER_TASK`` rows. The other side is replicated only for
    hot keys, once per salt. A row's salt is derived from its input partition id, which spreads
    even identical rows and is deterministic across task retries.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], reused: bool = False):
        self._rows, self._keys = rows, list(keys)
        self._hot = _find_hot_keys(rows, keys, ROWS_PER_TASK)
        if self._hot is not None:
            salted = self._with_tasks(rows.withColumn("_salt", spark_partition_id()))
            salted = salted.withColumn("_salt", col("_salt") % col("_tasks")).drop(
                "_tasks"
            )
            # Materializing the salts lets several joins in one plan reuse the same shuffle of the rows.
            self._rows = checkpoint(salted) if reused else salted

    def join(
        self, table: DataFrame, how: str = "inner", shuffled: bool = False
    ) -> DataFrame:
        """Join to ``table``. With ``shuffled``, neither side is broadcast, regardless of its estimated size."""
        keys = self._keys
        if self._hot is not None:
            all_salts = explode(sequence(lit(0), col("_tasks") - 1))
            table = (
                self._with_tasks(table).withColumn("_salt", all_salts).drop("_tasks")
            )
            keys = [*keys, "_salt"]
        return null_safe_join(
            self._rows, table.hint("shuffle_hash") if shuffled else table, keys, how
        ).drop("_salt")

    def _with_tasks(self, rows: DataFrame) -> DataFrame:
        return null_safe_join(rows, self._hot, self._keys, "left").fillna(1, "_tasks")
