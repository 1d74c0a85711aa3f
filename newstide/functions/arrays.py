"""Array helpers that operate within a single row and therefore need no shuffle."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal with a single JVM call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def isin_strings(column: str, values: Iterable[str]) -> Column:
    """Build an ``isin`` predicate for a long list of strings with a single JVM call instead of one per value."""
    sql_literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return expr(f"{column} IN ({sql_literals})") if sql_literals else lit(False)


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def element_counts(values: ColumnOrName) -> Column:
    """Return sorted (value, count) structs for the distinct elements of an array, which must not contain nulls."""

    def run_length_encode(sorted_values: Column) -> Column:
        run_end_indices = transform(
            sorted_values,
            lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i),
        )
        return bind_once(
            array_compact(run_end_indices),
            lambda run_ends: transform(
                run_ends,
                lambda end, i: struct(
                    get(sorted_values, end).alias("value"),
                    (end - coalesce(get(run_ends, i - 1), lit(-1)))
                    .cast("long")
                    .alias("count"),
                ),
            ),
        )

    return bind_once(sort_array(values), run_length_encode)


def after(values: ColumnOrName, index: ColumnOrName) -> Column:
    """Return the elements after the 0-based ``index``."""
    return F.slice(values, as_column(index) + 2, F.size(values))


def sparse_to_dense(entries_col: str, size: int) -> Column:
    """Expand a non-empty array of (at, value) structs, sorted by ``at``, to a zero-filled array of length ``size``."""
    # Pad each entry with the zeros that precede it, so each row is built in linear time.
    zero_sql = f"0 * {entries_col}[0].value"
    return expr(
        f"concat(flatten(transform({entries_col}, (entry, i) -> array_append("
        f"array_repeat({zero_sql}, entry.at - coalesce(get({entries_col}, i - 1).at, -1) - 1), entry.value"
        f"))), array_repeat({zero_sql}, {size - 1} - element_at({entries_col}, -1).at))"
    )
