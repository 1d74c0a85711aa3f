"""Exact quantiles computed from histograms, so that no task has to hold all the values of a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from newstide.functions.arrays import ColumnOrName, as_column
from newstide.operators.joins import broadcast_if_small, null_safe_join
from newstide.operators.ordering import add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def cumulative_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per group and distinct value, with the counts ``n``, ``n_so_far`` and ``n_total``."""
    counts = df.groupBy(*keys, value).agg(count("*").alias("n"))
    return add_running_totals(counts, keys, [value], ["n"])


def bounded_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute ``cumulative_histogram`` more cheaply for a ``value`` column known to have low cardinality."""
    return _add_cumulative_counts(
        df.groupBy(*keys, value).agg(count("*").alias("n")), keys, value
    )


def _add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "n_so_far": F.sum("n").over(window.orderBy(value)),
            "n_total": F.sum("n").over(window),
        }
    )


def quantile(value: ColumnOrName, p: float, window: WindowSpec | None = None) -> Column:
    """Aggregate a group's histogram to its ``p`` quantile, interpolating linearly at position ``p(n-1)``."""

    def group_min(column: Column) -> Column:
        return F.min(column) if window is None else F.min(column).over(window)

    position = f"{p}D * (n_total - 1)"
    lower = group_min(when(expr(f"n_so_far > floor({position})"), as_column(value)))
    upper = group_min(when(expr(f"n_so_far > ceil({position})"), as_column(value)))
    return lower + (upper - lower) * group_min(expr(f"{position} % 1"))


def quartiles(value: ColumnOrName, window: WindowSpec | None = None) -> list[Column]:
    return [quantile(value, p, window).alias(name) for name, p in QUARTILES.items()]


def tukey_fences() -> tuple[Column, Column]:
    """Return Tukey's lower and upper outlier fences, computed from the ``quartiles`` columns."""
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


def median_by_bins(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    bin_expr: Column,
    bin_sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's exact ``median`` when ``value`` has too many distinct values to shuffle a histogram.

    ``bin_expr`` must map values to a bounded number of bins and be monotonically non-decreasing. The first
    pass counts rows per bin to locate the median bins; the second considers only the values in those bins.
    Pass precomputed counts as ``bin_sizes`` (keys, bin, row count) to skip the first pass.
    """
    binned = df.select(*keys, value, bin_expr.alias("_bin"))
    counts = binned.groupBy(*keys, "_bin").count() if bin_sizes is None else bin_sizes
    position = (col("n_total") - 1) / 2
    n_before = col("n_so_far") - col("n")
    median_bins = (
        _add_cumulative_counts(counts.toDF(*keys, "_bin", "n"), keys, "_bin")
        .filter((col("n_so_far") > floor(position)) & (n_before <= ceil(position)))
        .select(
            *keys,
            "_bin",
            F.min(n_before).over(Window.partitionBy(*keys)).alias("_skipped"),
            col("n_total").alias("_size"),
        )
    )
    candidates = null_safe_join(
        binned, broadcast_if_small(median_bins), [*keys, "_bin"]
    )
    histogram = cumulative_histogram(
        candidates, [*keys, "_skipped", "_size"], value
    ).withColumns(
        {"n_so_far": col("n_so_far") + col("_skipped"), "n_total": col("_size")}
    )
    return histogram.groupBy(*keys).agg(quantile(value, 0.5).alias("median"))
