"""Build, reshape and aggregate popularity time series.

A series is either wide, with columns ``ts1`` to ``ts144``, or packed into a single ``slices`` array.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
)

from newstide.functions.levels import level_array, mean_level, replace_sentinel
from newstide.functions.times import epoch_micros, to_micros
from newstide.operators.joins import join_salted
from newstide.operators.selection import filter_date_not_null
from newstide.schemas import (
    NOT_OBSERVED,
    SLICE_COLUMNS,
    SLICE_COUNT,
    SLICE_MINUTES,
    SLICES_PER_DAY,
    SLICES_PER_HOUR,
)

SLICE_DURATION = timedelta(minutes=SLICE_MINUTES)
SERIES_KEY = ("id_link", "platform")
ROW_KEY = ("id_link", "platform", "topic")


def pack_slices(feedback: DataFrame) -> DataFrame:
    """Replace the slice columns with a single ``slices`` array."""
    other_columns = [name for name in feedback.columns if name not in SLICE_COLUMNS]
    return feedback.select(*other_columns, level_array().alias("slices"))


def wide(series: DataFrame, n_slices: int = SLICE_COUNT) -> DataFrame:
    """Expand ``slices`` into ``n_slices`` columns, padding shorter series with nulls."""
    other_columns = [name for name in series.columns if name != "slices"]
    return series.selectExpr(
        *other_columns, *(f"get(slices, {i}) AS ts{i + 1}" for i in range(n_slices))
    )


def replace_sentinels(
    feedback: DataFrame, sentinel: int = NOT_OBSERVED, replacement: int = 0
) -> DataFrame:
    """Replace ``sentinel`` in every slice column, leaving nulls and other negative levels unchanged."""
    return feedback.selectExpr(
        *(
            (
                f"if({name} = {sentinel}, {replacement}, {name}) AS {name}"
                if name in SLICE_COLUMNS
                else name
            )
            for name in feedback.columns
        )
    )


def merge_duplicate_series(
    feedback: DataFrame, columns: Sequence[str] = SLICE_COLUMNS
) -> DataFrame:
    """Deduplicate to one wide row per item and platform, taking the maximum level of each slice."""
    max_levels = expr(
        f"struct({', '.join(f'max({name}) AS {name}' for name in columns)})"
    )
    return (
        feedback.groupBy(*SERIES_KEY)
        .agg(max_levels.alias("all"))
        .select(*SERIES_KEY, "all.*")
    )


def get_series_for_items(feedback: DataFrame, items: DataFrame) -> DataFrame:
    """Return the deduplicated, packed series for ``items``, joined with the item columns.

    Spark estimates an array's size as a single element, so it could try to broadcast gigabytes of
    series. Both joins are therefore hinted as shuffle joins. Giving the items the same join key as
    the series avoids shuffling the slices a second time.
    """
    keyed_items = (
        feedback.select(*SERIES_KEY).distinct().join(items.hint("merge"), "id_link")
    )
    return pack_slices(merge_duplicate_series(feedback)).join(
        keyed_items.hint("shuffle_hash"), list(SERIES_KEY)
    )


def early_means(
    feedback: DataFrame,
    hour_slices: int = SLICES_PER_HOUR,
    day_slices: int = SLICES_PER_DAY,
) -> DataFrame:
    """Replace each row's levels with ``hour_mean`` and ``day_mean``, the means of its first slices.

    Unobserved slices count as 0. A mean is null if any of its slices is null, or if a packed series
    has too few slices.
    """
    if min(hour_slices, day_slices) < 1:
        raise ValueError("a mean needs at least one slice")
    slice_indices = range(max(hour_slices, day_slices))
    if "slices" in feedback.columns:
        levels = [f"get(slices, {i})" for i in slice_indices]
    else:
        levels = [f"ts{i + 1}" for i in slice_indices]
        if not set(levels) <= set(feedback.columns):
            raise ValueError(
                f"the table has fewer than the {len(levels)} slices asked for"
            )
    return feedback.select(
        *(name for name in feedback.columns if name not in ("slices", *SLICE_COLUMNS)),
        mean_level(levels[:hour_slices]).alias("hour_mean"),
        mean_level(levels[:day_slices]).alias("day_mean"),
    )


def period_means(feedback: DataFrame) -> DataFrame:
    """Compute each row's 48 hourly and 2 daily mean levels, using the same rules as ``early_means``."""
    n_hours = SLICE_COUNT // SLICES_PER_HOUR
    n_days = SLICE_COUNT // SLICES_PER_DAY
    daily_means = array(
        *(
            mean_level(day_columns)
            for day_columns in batched(SLICE_COLUMNS, SLICES_PER_DAY)
        )
    )
    hourly_mean = mean_level(
        [
            f"slices[at * {SLICES_PER_HOUR} + {offset}]"
            for offset in range(SLICES_PER_HOUR)
        ]
    )
    df = pack_slices(feedback.withColumn("days", daily_means))
    df = df.withColumn("at", explode(sequence(lit(0), lit(n_hours + n_days - 1))))
    is_hour = col("at") < n_hours
    period_index = col("at") % n_hours
    return df.select(
        *ROW_KEY,
        when(is_hour, "hour").otherwise("day").alias("horizon"),
        (period_index + 1).alias("period"),
        when(is_hour, hourly_mean)
        .otherwise(get("days", period_index))
        .alias("avg_popularity"),
    )


def to_long_format(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Explode each feedback row into one row per slice, with the slice's end timestamp."""
    publish_dates = news.select("id_link", "publish_date")
    exploded = join_salted(
        pack_slices(feedback), publish_dates, ["id_link"], "left"
    ).select(*ROW_KEY, "publish_date", posexplode_outer("slices").alias("at", "level"))
    slice_no = col("at") + 1
    return exploded.select(
        *ROW_KEY,
        slice_no.alias("slice_no"),
        (col("publish_date") + lit(SLICE_DURATION) * slice_no).alias("slice_end"),
        replace_sentinel("level").alias("popularity"),
        coalesce(col("level") >= 0, lit(False)).alias("observed"),
    )


def build_series_from_readings(readings: DataFrame, news: DataFrame) -> DataFrame:
    """Resample irregular counter readings into packed series.

    Each slice takes the latest valid reading as of its end, so levels are forward-filled and may decrease.
    Readings are first reduced to one per slice, so at most 144 are collected per series.
    """
    items = filter_date_not_null(news).select(
        "id_link", "topic", epoch_micros("publish_date").alias("start")
    )
    age = epoch_micros("read_at") - col("start")
    slice_micros = to_micros(SLICE_DURATION)
    valid_readings = (
        join_salted(readings.filter(col("popularity") >= 0), items, ["id_link"])
        .withColumn("age", age)
        .filter(col("age").between(0, SLICE_COUNT * slice_micros))
        .withColumn(
            "slice_no",
            expr(f"int(greatest((age + {slice_micros - 1}) DIV {slice_micros}, 1))"),
        )
    )
    latest_level = F.max(struct("read_at", "reading_id", "popularity"))["popularity"]
    sparse_series = (
        valid_readings.groupBy(*ROW_KEY, "slice_no")
        .agg(latest_level.alias("level"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(struct("slice_no", "level"))).alias("steps"))
    )
    forward_filled = expr(
        f"concat(array_repeat({NOT_OBSERVED}L, steps[0].slice_no - 1), "
        "flatten(transform(steps, (step, i) -> array_repeat(step.level, "
        f"coalesce(get(steps, i + 1).slice_no, {SLICE_COUNT + 1}) - step.slice_no))))"
    )
    return sparse_series.select(*ROW_KEY, forward_filled.alias("slices"))
