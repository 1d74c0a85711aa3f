"""Popularity levels: cumulative totals per time slice, with -1 as the sentinel for "not observed".

Expressions over many slice columns are written as SQL strings so they can be built in a single JVM call.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    expr,
    get,
    greatest,
    lit,
    ln,
    nullif,
    transform,
    when,
)

from newstide.functions.arrays import ColumnOrName, as_column
from newstide.schemas import NOT_OBSERVED, SLICE_COLUMNS


def replace_sentinel(
    level: ColumnOrName, sentinel: int = NOT_OBSERVED, replacement: int = 0
) -> Column:
    """Replace ``sentinel`` with ``replacement``. Nulls and other negative levels are unchanged."""
    level = as_column(level)
    return when(level == sentinel, replacement).otherwise(level)


def log_popularity(popularity: ColumnOrName = "popularity") -> Column:
    """Return the natural logarithm of ``popularity``."""
    return ln(popularity)


def level_array(columns: Sequence[str] = SLICE_COLUMNS) -> Column:
    """Combine the slice columns of a wide feedback row into one array."""
    return expr(f"array({', '.join(columns)})")


def mean_level(level_exprs: Sequence[str]) -> Column:
    """Average levels given as SQL expressions, treating -1 as 0. Return null if any level is null."""
    terms = [
        f"double(if({level} = {NOT_OBSERVED}, 0, {level}))" for level in level_exprs
    ]
    return expr(_balanced_sum(terms)) / len(level_exprs)


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, because the analyzer needs one pass per nesting level."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"


def slice_gain(slices: ColumnOrName, index: ColumnOrName) -> Column:
    """Return the increase in the running maximum at the 0-based ``index``. The maximum starts at 0."""
    index, zero = as_column(index), lit(0)
    level = get(slices, index)
    previous_max = greatest(array_max(F.slice(slices, 1, index)), zero)
    # Most slices don't exceed the previous one, so check that first to avoid scanning for the maximum.
    exceeds_previous = level > greatest(get(slices, index - 1), zero)
    return when(exceeds_previous, greatest(level - previous_max, zero)).otherwise(zero)


def first_slice_reaching(slices: ColumnOrName, threshold: Column | int) -> Column:
    """Return the 1-based position of the first slice at or above ``threshold``, or null if there is none."""
    meets_threshold = transform(slices, lambda level: level >= threshold)
    return nullif(array_position(meets_threshold, True), lit(0)).cast("int")
