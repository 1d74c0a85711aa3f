"""The distribution of final popularity: box plot statistics, outliers, concentration and rankings."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from newstide.functions.levels import log_popularity
from newstide.functions.times import (
    publish_day,
    publish_hour,
    publish_weekday,
    weekday_name,
)
from newstide.operators.joins import join_summary
from newstide.operators.ordering import add_running_totals, top_rows
from newstide.operators.quantiles import (
    FENCE_TOLERANCE,
    QUARTILES,
    bounded_histogram,
    cumulative_histogram,
    tukey_fences,
    quartiles,
)
from newstide.operators.selection import (
    filter_known_popularity,
    filter_positive_popularity,
    filter_value_range,
    filter_date_not_null,
)
from newstide.schemas import PLATFORM_COLUMNS, PLATFORMS
from newstide.session import checkpoint

# The log popularity range shown in box plots, equivalent to popularity from 1 to 22,026.
LOG_LIMITS = (0.0, 10.0)

# Up to this log popularity, a group's histogram has under half a million rows.
_SMALL_HISTOGRAM_MAX_LOG = 13.0

Limits = tuple[float, float] | None


def prepare_popularity_rows(news: DataFrame) -> DataFrame:
    """Return one row per item and platform with positive popularity, adding its log and calendar columns."""
    return filter_positive_popularity(news).select(
        "id_link",
        "platform",
        "topic",
        publish_day().alias("day"),
        publish_hour().alias("hour"),
        publish_weekday().alias("weekday"),
        "popularity",
        log_popularity().alias("log_popularity"),
        log_popularity().between(*LOG_LIMITS).alias("in_range"),
    )


def box_plot_statistics(
    df: DataFrame, keys: Sequence[str], limits: Limits = LOG_LIMITS
) -> DataFrame:
    """Compute box plot statistics of log popularity per group, excluding values outside ``limits``."""
    value = log_popularity()
    if limits is not None:
        df = filter_value_range(df, value, *limits)
    if limits is not None and limits[1] <= _SMALL_HISTOGRAM_MAX_LOG:
        histogram = bounded_histogram(df, keys, "popularity")
        with_quartiles = histogram.select(
            "*", *quartiles(value, Window.partitionBy(*keys))
        )
    else:
        histogram = cumulative_histogram(df, keys, "popularity")
        with_quartiles = join_summary(
            histogram, histogram.groupBy(*keys).agg(*quartiles(value)), keys
        )
    lower_fence, upper_fence = tukey_fences()
    is_inlier = value.between(
        lower_fence - FENCE_TOLERANCE, upper_fence + FENCE_TOLERANCE
    )
    return with_quartiles.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.min(when(is_inlier, value)).alias("whisker_lo"),
        *(F.min(name).alias(name) for name in QUARTILES),
        F.max(when(is_inlier, value)).alias("whisker_hi"),
        F.sum(when(is_inlier, 0).otherwise(col("n"))).alias("n_outliers"),
    )


def box_by_hour(
    news: DataFrame, platforms: Sequence[str] = PLATFORMS, limits: Limits = LOG_LIMITS
) -> DataFrame:
    items = filter_positive_popularity(
        filter_date_not_null(news).withColumn("hour", publish_hour()), platforms
    )
    return box_plot_statistics(items, ["platform", "hour"], limits)


def box_by_weekday(
    news: DataFrame, platforms: Sequence[str] = PLATFORMS, limits: Limits = LOG_LIMITS
) -> DataFrame:
    items = filter_date_not_null(news).withColumn("weekday", publish_weekday())
    keys = ["platform", "weekday"]
    stats = box_plot_statistics(
        filter_positive_popularity(items, platforms), keys, limits
    )
    weekday_label = weekday_name("weekday").alias("weekday_name")
    return stats.select(*keys, weekday_label, *stats.columns[len(keys) :])


def find_outlier_items(news: DataFrame) -> DataFrame:
    """Return items whose log popularity exceeds the upper Tukey fence for their platform, topic and hour."""
    keys = ["platform", "topic", "hour"]
    items = filter_positive_popularity(
        filter_date_not_null(news).withColumn("hour", publish_hour())
    )
    group_quartiles = (
        cumulative_histogram(items, keys, "popularity")
        .groupBy(keys)
        .agg(*quartiles(log_popularity()))
    )
    _, upper_fence = tukey_fences()
    with_fence = join_summary(
        items, group_quartiles.select(*keys, upper_fence.alias("fence")), keys
    )
    outliers = with_fence.filter(log_popularity() - col("fence") > FENCE_TOLERANCE)
    return outliers.select("id_link", *keys, "popularity", "fence")


def top_items(news: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most popular items per platform, topic and day, with their share of the group total."""
    keys = ["platform", "topic", "day"]
    items = filter_positive_popularity(
        filter_date_not_null(news).withColumn("day", publish_day())
    )
    totals = items.groupBy(*keys).agg(
        F.sum(col("popularity").cast("double")).alias("total")
    )
    top_k = top_rows(items, keys, [desc("popularity"), "id_link"], k)
    share = (col("popularity") / col("total")).alias("share")
    return join_summary(top_k, totals, keys).select(
        *keys, "rank", "id_link", "title", "source", "popularity", share
    )


def concentration_metrics(news: DataFrame, top_divisor: int = 100) -> DataFrame:
    """Measure the concentration of popularity per platform and topic.

    Returns the Gini coefficient, the share of the most popular 1/``top_divisor`` of the items, and the
    minimum number of items that account for half of the total. All are derived from the popularity histogram.
    """
    keys = ["platform", "topic"]
    n, popularity = col("n"), col("popularity")
    histogram = (
        filter_known_popularity(news)
        .groupBy(*keys, "popularity")
        .agg(count("*").alias("n"))
        .withColumn("mass", n * popularity)
    )
    cumulative = add_running_totals(
        histogram, keys, [desc("popularity")], ["n", "mass"]
    )

    def clamp_to_bin_count(n_remaining: Column) -> Column:
        """Clamp ``n_remaining`` between 0 and the item count of the current histogram row."""
        return greatest(least(n_remaining, n), lit(0))

    n_above = col("n_so_far") - n
    n_below = col("n_total") - col("n_so_far")
    n_top = expr(f"(n_total + {top_divisor - 1}) DIV {top_divisor}")
    mass_to_half = "mass_total - mass_total DIV 2 - (mass_so_far - mass)"
    n_to_half = expr(f"({mass_to_half} + popularity - 1) DIV popularity")
    # In the sum of pairwise differences, a value is added once per smaller value and subtracted once per larger.
    sums = cumulative.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("mass").alias("total"),
        F.sum(col("mass").cast("double") * (n_below - n_above)).alias("differences"),
        F.sum(popularity * clamp_to_bin_count(n_top - n_above)).alias("top_mass"),
        F.sum(when(popularity > 0, clamp_to_bin_count(n_to_half))).alias(
            "items_for_half"
        ),
    )
    return sums.select(
        *keys,
        "n",
        "total",
        try_divide(col("differences") / n, "total").alias("gini"),
        try_divide("top_mass", "total").alias("top_share"),
        "items_for_half",
    )


def rank_correlation(news: DataFrame) -> DataFrame:
    """Compute Spearman's correlation per topic and platform pair, over items with known popularity on both."""
    keys = ["topic", "platform_a", "platform_b"]
    platform_pairs = [
        struct(
            lit(platform_a).alias("platform_a"),
            lit(platform_b).alias("platform_b"),
            col(PLATFORM_COLUMNS[platform_a]).alias("a"),
            col(PLATFORM_COLUMNS[platform_b]).alias("b"),
        )
        for platform_a, platform_b in combinations(sorted(PLATFORMS), 2)
    ]
    joint_counts = checkpoint(
        news.select("topic", inline(array(*platform_pairs)))
        .filter("a >= 0 AND b >= 0")
        .groupBy(*keys, "a", "b")
        .agg(count("*").alias("n"))
    )
    marginals = joint_counts.unpivot([*keys, "n"], ["a", "b"], "side", "value")
    marginals = marginals.groupBy(*keys, "side", "value").agg(F.sum("n").alias("n"))
    # Tie-averaged ranks, mean-centered and doubled to keep them integral.
    centered_rank = (2 * col("n_so_far") - col("n") - col("n_total")).cast("double")
    ranks = checkpoint(add_running_totals(marginals, [*keys, "side"], ["value"], ["n"]))
    for side in ("a", "b"):
        side_ranks = ranks.filter(col("side") == side)
        side_ranks = side_ranks.select(
            *keys, col("value").alias(side), centered_rank.alias(f"rank_{side}")
        )
        joint_counts = join_summary(joint_counts, side_ranks, [*keys, side])
    denominator = expr(
        "sqrt(sum(n * rank_a * rank_a)) * sqrt(sum(n * rank_b * rank_b))"
    )
    rho = try_divide(expr("sum(n * rank_a * rank_b)"), denominator)
    return joint_counts.groupBy(*keys).agg(F.sum("n").alias("n"), rho.alias("rho"))
