"""Sums over a time window around each item's publication time, computed without a self-join."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, when

from newstide.functions.times import epoch_micros, to_micros
from newstide.operators.ordering import add_running_totals


def totals_around(
    items: DataFrame,
    keys: Sequence[str],
    start: timedelta,
    end: timedelta,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each ``id_link``, sum ``amounts`` over items in its group published ``start`` to ``end`` after it.

    Both offsets are inclusive and may be negative. Items must have a ``publish_date``, and amounts
    should be integers or decimals so that subtraction is exact.

    Uses a sweep line: each item emits one event with its amounts at its publication time, and one
    boundary event at each end of its window. The result is the difference between the running totals
    at the two boundaries. The work is linear in the number of items, even when timestamps are skewed.
    """
    offsets = lit([to_micros(start), 0, to_micros(end)]).cast("array<long>")
    events = items.select(
        *keys,
        "id_link",
        epoch_micros("publish_date").alias("time"),
        *(amount.alias(name) for name, amount in amounts.items()),
    ).select("*", posexplode(offsets).alias("kind", "offset"))
    # The sign breaks timestamp ties: lower boundaries sort before the amounts, upper boundaries after.
    events = events.select(
        *keys,
        "id_link",
        (col("time") + col("offset")).alias("time"),
        (col("kind") - 1).alias("sign"),
        *(
            when(col("kind") == 1, col(name)).otherwise(0).alias(name)
            for name in amounts
        ),
    )
    totals = add_running_totals(
        events, keys, ["time", "sign", "id_link"], list(amounts)
    )

    def sum_in_window(name: str) -> Column:
        running_total = col(f"{name}_so_far")
        return F.sum(
            when(col("sign") > 0, running_total).otherwise(-running_total)
        ).alias(name)

    return (
        totals.filter(col("sign") != 0)
        .groupBy("id_link")
        .agg(*map(sum_in_window, amounts))
    )
