"""Point-in-time backtest of the hourly most-shared ranking, using only the data available at each hour."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from newstide.functions.times import (
    time_bucket_start,
    epoch_micros,
    to_micros,
    time_bucket,
)
from newstide.operators.joins import null_safe_join
from newstide.operators.ordering import top_rows
from newstide.operators.selection import filter_date_not_null
from newstide.operators.series import SLICE_DURATION, get_series_for_items
from newstide.schemas import SLICE_COUNT, SLICES_PER_HOUR
from newstide.session import materialize, compute_num_partitions

RANKING_SIZE = 10
SERIES_PER_TASK = 20_000
_HOUR = timedelta(hours=1)
_INSTANT = timedelta(microseconds=1)
_RANKING_KEY = ["hour", "platform", "topic"]
_LIFETIME_HOURS = SLICE_COUNT // SLICES_PER_HOUR
_TIME_BUCKET_HOURS = _LIFETIME_HOURS // 4
_TIME_BUCKET_KEY = ["span_start", "platform", "topic"]


def hourly_rankings(
    feedback: DataFrame, news: DataFrame, k: int = RANKING_SIZE
) -> DataFrame:
    """Return the ``k`` most popular active items per platform and topic as of each full hour.

    An item is active from the end of its first slice until the end of its last. ``captured`` is the final
    popularity of the ranked items divided by that of the ideal ranking, or null if the latter is 0.
    Each task emits only its local top ``k`` per ranking, so a skewed hour is never shuffled to a single task.
    """
    series = materialize(_hourly_scores(feedback, news))
    # Each series explodes into 48 rows to sort. Series close in time share rankings, so range
    # partitioning leaves few rows to shuffle after the local top-k.
    num_partitions = compute_num_partitions(
        series.sparkSession, series.count(), SERIES_PER_TASK
    )
    candidates = _prune_dominated_series(series, k).repartitionByRange(
        num_partitions, "platform", "topic", "first_hour", "id_link"
    )
    active = candidates.select("*", posexplode("peaks").alias("at", "peak")).withColumn(
        "score", _score_at_hour("at")
    )
    active = active.select(
        "platform",
        "topic",
        expr("first_hour + at AS hour"),
        "id_link",
        "score",
        "final",
    )

    top_by_score = top_rows(active, _RANKING_KEY, [desc("score"), "id_link"], k)
    top_by_final = top_rows(active, _RANKING_KEY, [desc("final"), "id_link"], k)
    final = col("final").cast("double")
    combined = (
        top_by_score.select(
            *_RANKING_KEY,
            struct("rank", "id_link").alias("entry"),
            final.alias("listed"),
        )
        .unionByName(
            top_by_final.select(*_RANKING_KEY, final.alias("best")),
            allowMissingColumns=True,
        )
        .unionByName(_count_active_series(series), allowMissingColumns=True)
    )
    return combined.groupBy(
        "platform", "topic", time_bucket_start("hour", _HOUR).alias("as_of")
    ).agg(
        F.sum("count").alias("n_live"),
        sort_array(collect_list("entry"))["id_link"].alias("top_items"),
        try_divide(F.sum("listed"), F.sum("best")).alias("captured"),
    )


def _score_at_hour(offset_col: str) -> Column:
    """Return a series' maximum popularity up to and including the zero-based hour offset in ``offset_col``."""
    return array_max(F.slice("peaks", 1, col(offset_col) + 1))


def _prune_dominated_series(series: DataFrame, k: int) -> DataFrame:
    """Drop series that ``k`` others outrank, in both score and final popularity, at every active hour.

    Time is divided into buckets. Scores never decrease, so ``k`` series that are active throughout a bucket
    set a lower bound for all of its rankings. A series can't enter a ranking if it stays below the lower
    bounds of all buckets that it may overlap.
    """
    full_bucket_offsets = expr(
        f"sequence(int(pmod(-first_hour, {_TIME_BUCKET_HOURS})), n_hours - {_TIME_BUCKET_HOURS}, {_TIME_BUCKET_HOURS})"
    )
    series_bounds = series.withColumn("at", explode(full_bucket_offsets)).select(
        "platform",
        "topic",
        expr("first_hour + at AS span_start"),
        least(_score_at_hour("at"), "final").alias("floor"),
    )
    bucket_bounds = top_rows(
        series_bounds, _TIME_BUCKET_KEY, [desc("floor")], k
    ).filter(col("rank") == k)
    start_buckets = expr(
        f"sequence(span_start - {_LIFETIME_HOURS}, span_start, {_TIME_BUCKET_HOURS})"
    )
    has_all_bounds = count("*") == _LIFETIME_HOURS // _TIME_BUCKET_HOURS + 1
    min_bounds = (
        bucket_bounds.withColumn("span_start", explode(start_buckets))
        .groupBy(_TIME_BUCKET_KEY)
        .agg(when(has_all_bounds, F.min("floor")).alias("floor"))
    )
    bucketed = series.withColumn(
        "span_start", expr(f"first_hour - pmod(first_hour, {_TIME_BUCKET_HOURS})")
    )
    bucketed = null_safe_join(
        bucketed, min_bounds.hint("shuffle_hash"), _TIME_BUCKET_KEY, "left"
    )
    return bucketed.filter(
        "greatest(array_max(peaks), final) >= coalesce(floor, 0)"
    ).select(series.columns)


def _count_active_series(series: DataFrame) -> DataFrame:
    """Return the ``count`` of active series per ranking, using a running total over at most one row per hour."""
    deltas = series.selectExpr(
        "platform",
        "topic",
        "stack(2, first_hour, 1, first_hour + n_hours, -1) AS (hour, step)",
    )
    hourly_deltas = deltas.groupBy(_RANKING_KEY).agg(F.sum("step").alias("step"))
    window = Window.partitionBy("platform", "topic").orderBy("hour")
    counts = hourly_deltas.withColumns(
        {"count": F.sum("step").over(window), "until": lead("hour").over(window)}
    )
    return counts.filter("count > 0").select(
        "platform", "topic", expr("explode(sequence(hour, until - 1)) AS hour"), "count"
    )


def _hourly_scores(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Return each series with its ``final`` popularity and the ``peaks`` that ``_score_at_hour`` reads.

    ``peaks`` has one value for each of the ``n_hours`` active hours: the maximum popularity reported in that hour.
    """

    def hourly_peak(n_slices: Column) -> Column:
        return greatest(
            *(get("slices", n_slices - lag) for lag in range(1, SLICES_PER_HOUR + 1)),
            lit(0),
        )

    first_hour = (
        time_bucket(col("publish_date") + lit(SLICE_DURATION - _INSTANT), _HOUR) + 1
    )
    initial_age_micros = col("first_hour") * to_micros(_HOUR) - epoch_micros(
        "publish_date"
    )
    items = filter_date_not_null(news).withColumn("first_hour", first_hour)
    items = items.select(
        "id_link",
        "topic",
        "first_hour",
        (initial_age_micros / to_micros(SLICE_DURATION)).cast("int").alias("known"),
    )
    known_slice_counts = sequence("known", lit(SLICE_COUNT - 1), lit(SLICES_PER_HOUR))
    return get_series_for_items(feedback, items).select(
        "platform",
        "topic",
        "id_link",
        "first_hour",
        size(known_slice_counts).alias("n_hours"),
        transform(known_slice_counts, hourly_peak).alias("peaks"),
        greatest(get("slices", SLICE_COUNT - 1), lit(0)).alias("final"),
    )
