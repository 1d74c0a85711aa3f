"""Aggregations of the sentiment scores provided with each news item."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log1p,
    try_divide,
    when,
)

from newstide.functions.scores import finite_or_null, pooled_mean, pooled_totals
from newstide.functions.times import publish_day
from newstide.operators.joins import null_safe_join
from newstide.operators.ordering import add_running_totals
from newstide.operators.selection import (
    STUDY_PERIOD,
    Period,
    filter_known_popularity,
    filter_date_not_null,
)
from newstide.schemas import TEXT_FIELDS
from newstide.session import checkpoint


def sentiment_by_field(news: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of title scores and of headline scores per topic, in one pass."""
    aggregates = []
    for field in TEXT_FIELDS:
        score = finite_or_null(f"sentiment_{field}")
        aggregates += [
            count(score).alias(f"{field}_n"),
            coalesce(F.sum(score), lit(0.0)).alias(f"{field}_sum"),
            avg(score).alias(f"{field}_avg"),
        ]
    return news.groupBy("topic").agg(*aggregates)


def sentiment_summary(news: DataFrame) -> DataFrame:
    """Compute the sum and mean of the pooled title and headline scores per topic."""
    totals = news.groupBy("topic").agg(*pooled_totals())
    return totals.select(
        "topic",
        col("score_sum").alias("total_sum_sentiment"),
        pooled_mean().alias("avg_sentiment"),
    )


def daily_summary(news: DataFrame) -> DataFrame:
    """Compute the item count and mean score per topic and publication day."""
    grouped = filter_date_not_null(news).groupBy("topic", publish_day().alias("day"))
    totals = grouped.agg(count("*").alias("nr_news"), *pooled_totals())
    return totals.select(
        "topic", "day", "nr_news", pooled_mean().alias("avg_sentiment")
    )


def moving_average(
    news: DataFrame, period: Period = STUDY_PERIOD, window_days: int = 7
) -> DataFrame:
    """Compute each topic's daily mean score and trailing ``window_days`` mean for every day in the period."""
    extended_period = Period(
        period.after - timedelta(days=window_days - 1), period.before
    )
    # Out-of-range items are grouped under a null day so their topics still appear in the calendar.
    day = when(extended_period.holds(), publish_day()).alias("day")
    daily = checkpoint(news.groupBy("topic", day).agg(*pooled_totals()))
    calendar = (
        daily.select("topic")
        .distinct()
        .withColumn("day", explode(extended_period.days()))
    )
    window = Window.partitionBy("topic").orderBy("day").rowsBetween(1 - window_days, 0)
    averages = null_safe_join(calendar, daily, ["topic", "day"], "left").select(
        "topic",
        "day",
        coalesce("n_scores", lit(0)).alias("n_scores"),
        pooled_mean().alias("day_avg"),
        try_divide(
            F.sum("score_sum").over(window), F.sum("n_scores").over(window)
        ).alias("week_avg"),
    )
    return averages.filter(col("day") > period.after)


def popularity_by_band(news: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compute mean log popularity per quantile band of title sentiment. Tied scores share a band."""
    group_keys = ["platform", "topic"]
    score_totals = (
        filter_known_popularity(
            news.filter(finite_or_null("sentiment_title").isNotNull())
        )
        .groupBy(*group_keys, col("sentiment_title").alias("score"))
        .agg(count("*").alias("n"), F.sum(log1p("popularity")).alias("log_sum"))
    )
    band = expr(f"int(1 + {n_bands} * (n_so_far - n) DIV n_total)").alias("band")
    return (
        add_running_totals(score_totals, group_keys, ["score"], ["n"])
        .groupBy(*group_keys, band)
        .agg(
            F.sum("n").alias("n_items"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            (F.sum("log_sum") / F.sum("n")).alias("mean_log_popularity"),
        )
    )
