"""Merge functions that reduce a DataFrame to one row per key. All are commutative and associative."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

MergeFunction = Callable[[DataFrame], DataFrame]


def make_sum_merge(
    keys: Sequence[str], greatest: Sequence[str] = (), least: Sequence[str] = ()
) -> MergeFunction:
    """Build a merge that takes the max of ``greatest``, the min of ``least`` and the sum of other columns per key."""
    agg_overrides = {**dict.fromkeys(greatest, F.max), **dict.fromkeys(least, F.min)}

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in keys]
        agg_exprs = [
            agg_overrides.get(name, F.sum)(name).alias(name) for name in value_columns
        ]
        return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)

    return merge


def make_keep_last_merge(keys: Sequence[str], order: Sequence[str]) -> MergeFunction:
    """Build a merge that deduplicates by key, keeping the last row by the ``order`` columns."""
    return _make_dedup_merge(max_by, keys, order)


def make_keep_first_merge(keys: Sequence[str], order: Sequence[str]) -> MergeFunction:
    """Build a merge that deduplicates by key, keeping the first row by the ``order`` columns."""
    return _make_dedup_merge(min_by, keys, order)


def _make_dedup_merge(
    agg_func: Callable, keys: Sequence[str], order: Sequence[str]
) -> MergeFunction:
    # Unlike a ranking window, partial aggregation reduces even a hot key to one row per task.
    def merge(df: DataFrame) -> DataFrame:
        value_struct = struct(*(name for name in df.columns if name not in keys))
        deduplicated = df.groupBy(*keys).agg(
            agg_func(value_struct, struct(*order)).alias("_chosen")
        )
        return deduplicated.select(*keys, "_chosen.*").select(df.columns)

    return merge


def current_versions(deliveries: DataFrame) -> DataFrame:
    """Return each item's latest revision, including retractions. The highest ``delivery_id`` breaks ties."""
    return make_keep_last_merge(["id_link"], ["revised_at", "delivery_id"])(deliveries)
