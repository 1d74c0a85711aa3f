"""Popularity growth metrics for the two days after publication."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    log1p,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from newstide.functions.arrays import after
from newstide.functions.levels import (
    first_slice_reaching,
    slice_gain,
    level_array,
    replace_sentinel,
)
from newstide.functions.times import publish_weekday, time_bucket
from newstide.operators.joins import join_summary
from newstide.operators.quantiles import median_by_bins
from newstide.operators.selection import filter_date_not_null
from newstide.operators.series import (
    SERIES_KEY,
    SLICE_DURATION,
    merge_duplicate_series,
    pack_slices,
    get_series_for_items,
)
from newstide.schemas import SLICE_COLUMNS, SLICE_COUNT, SLICES_PER_DAY, SLICES_PER_HOUR
from newstide.session import checkpoint

FINAL_SLICE_COLUMN = SLICE_COLUMNS[-1]
_SLICES_PER_WEEK = timedelta(weeks=1) // SLICE_DURATION
_SHARE_BINS = 32


def _aggregate_by_slice(
    feedback: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate popularity levels by platform, topic and slice.

    ``aggregate`` receives rows (cell, level, final, log_final) and groups them by ``cell``, an integer
    surrogate key for all three keys. Hashing two strings for every slice would double the work.
    """
    keys = ["platform", "topic"]
    groups_with_ids = (
        feedback.select(keys)
        .distinct()
        .withColumn("group", monotonically_increasing_id())
    )
    groups = checkpoint(groups_with_ids)
    series = feedback.select(
        *keys, level_array().alias("slices"), col(FINAL_SLICE_COLUMN).alias("final")
    )
    levels = (
        join_summary(series.withColumn("log_final", log1p("final")), groups, keys)
        .select(
            "group",
            "final",
            "log_final",
            posexplode_outer("slices").alias("at", "level"),
        )
        .withColumn("cell", col("group") * SLICE_COUNT + col("at"))
    )
    summary = aggregate(levels)
    summary_with_keys = summary.withColumn(
        "group", expr(f"cell DIV {SLICE_COUNT}")
    ).join(groups, "group")
    slice_no = expr(f"int(cell % {SLICE_COUNT} + 1) AS slice_no")
    return summary_with_keys.select(*keys, slice_no, *summary.drop("cell").columns)


def growth_curve(feedback: DataFrame) -> DataFrame:
    """Compute the mean level and the median share of the final level per platform, topic and slice."""

    def aggregate(levels: DataFrame) -> DataFrame:
        shares = levels.withColumn(
            "share", expr("if(level >= 0 AND final > 0, level / final, NULL)")
        )
        share_bin = when(
            isnotnull("share"), floor(least("share", lit(2.0)) * _SHARE_BINS)
        )
        bins = shares.groupBy("cell", share_bin.alias("bin")).agg(
            count("level").alias("n_levels"),
            count_if(col("level") >= 0).alias("n_seen"),
            F.sum(replace_sentinel("level").cast("double")).alias("total"),
        )
        bins = checkpoint(bins)
        means = bins.groupBy("cell").agg(
            F.sum("n_seen").alias("n_seen"),
            try_divide(F.sum("total"), F.sum("n_levels")).alias("mean_level"),
        )
        bin_sizes = bins.select("cell", "bin", "n_levels").dropna()
        medians = median_by_bins(
            shares.filter(isnotnull("share")), ["cell"], "share", share_bin, bin_sizes
        )
        return means.join(
            medians.withColumnRenamed("median", "median_share"), "cell", "left"
        )

    return _aggregate_by_slice(feedback, aggregate)


def early_final_correlation(feedback: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of log level with final log level per platform, topic and slice."""

    def aggregate(levels: DataFrame) -> DataFrame:
        observed = levels.filter("level >= 0 AND final >= 0").withColumn(
            "log_level", log1p("level")
        )
        has_variance = expr("min(level) < max(level) AND min(final) < max(final)")
        stddev_product = stddev_pop("log_level") * stddev_pop("log_final")
        pearson = when(
            has_variance,
            try_divide(covar_pop("log_level", "log_final"), stddev_product),
        )
        return observed.groupBy("cell").agg(
            count("*").alias("n"), pearson.alias("correlation")
        )

    return _aggregate_by_slice(feedback, aggregate).filter(
        col("slice_no") < SLICE_COUNT
    )


def growth_milestones(feedback: DataFrame) -> DataFrame:
    """Find when each series was first observed, reached 50% and 90% of its final level, and grew fastest."""
    series = (
        merge_duplicate_series(feedback)
        .filter(col(FINAL_SLICE_COLUMN) > 0)
        .withColumn("final_level", col(FINAL_SLICE_COLUMN))
    )
    # A milestone can only occur at an observed slice whose level differs from the previous slice.
    level_changes = (
        pack_slices(series)
        .select("*", posexplode_outer("slices").alias("at", "level"))
        .filter("level >= 0 AND NOT level <=> get(slices, at - 1)")
        .withColumns({"slice_no": col("at") + 1, "gain": slice_gain("slices", "at")})
    )

    def first_slice_near_final(gap_divisor: int) -> Column:
        return expr(
            f"min(slice_no) FILTER (WHERE level >= final_level - final_level DIV {gap_divisor})"
        )

    return level_changes.groupBy(*SERIES_KEY, "final_level").agg(
        F.min("slice_no").alias("first_seen"),
        first_slice_near_final(2).alias("half_slice"),
        first_slice_near_final(10).alias("ninety_slice"),
        min_by("slice_no", struct(-col("gain"), "slice_no")).alias("peak_slice"),
        F.max("gain").alias("peak_gain"),
    )


def lead_lag(feedback: DataFrame) -> DataFrame:
    """Compute the distribution of lags, in slices, from an item's first engagement on platform A to that on B."""
    first_engagements = (
        feedback.groupBy(*SERIES_KEY)
        .agg(F.min(first_slice_reaching(level_array(), 1)).alias("take_off"))
        .filter(col("take_off").isNotNull())
        .groupBy("id_link")
        .agg(
            sort_array(collect_list(struct("platform", "take_off"))).alias("platforms")
        )
    )
    exploded = first_engagements.select(
        "platforms", posexplode("platforms").alias("at", "a")
    )
    lags = (
        exploded.select("a", explode(after("platforms", "at")).alias("b"))
        .groupBy(
            col("a.platform").alias("platform_a"),
            col("b.platform").alias("platform_b"),
            (col("b.take_off") - col("a.take_off")).alias("lag_slices"),
        )
        .agg(count("*").alias("n_items"))
    )
    pair_total = F.sum("n_items").over(Window.partitionBy("platform_a", "platform_b"))
    return lags.withColumn("share", col("n_items") / pair_total)


def engagement_by_clock_hour(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Sum popularity gains per platform, weekday and clock hour, bucketing each slice by its start time."""
    # Slices are the same length as the week's 20-minute slots, so integer arithmetic maps each to its slot.
    slot_of_day = pmod(time_bucket("publish_date", SLICE_DURATION), lit(SLICES_PER_DAY))
    first_slot = ((publish_weekday() - 1) * SLICES_PER_DAY + slot_of_day).alias(
        "first_slot"
    )
    series = get_series_for_items(
        feedback, filter_date_not_null(news).select("id_link", first_slot)
    )
    week_hour = expr(f"(first_slot + at) % {_SLICES_PER_WEEK} DIV {SLICES_PER_HOUR}")
    gains = series.withColumn(
        "at", explode(sequence(lit(0), lit(SLICE_COUNT - 1)))
    ).select(
        "platform",
        week_hour.alias("week_hour"),
        slice_gain("slices", "at").alias("gain"),
    )
    totals = gains.groupBy("platform", "week_hour").agg(
        count("*").alias("n_slices"),
        count_if(col("gain") > 0).alias("n_active"),
        F.sum("gain").alias("total_gain"),
    )
    return totals.selectExpr(
        "platform",
        "int(week_hour DIV 24 + 1) AS weekday",
        "int(week_hour % 24) AS hour",
        *("n_slices", "n_active", "total_gain"),
    )
