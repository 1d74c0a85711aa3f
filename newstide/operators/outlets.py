"""News outlet metrics: overall summary statistics and point-in-time trailing popularity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from newstide.functions.scores import pooled_mean, pooled_totals
from newstide.operators.joins import null_safe_join
from newstide.operators.quantiles import cumulative_histogram, quantile
from newstide.operators.selection import filter_known_popularity
from newstide.operators.time_ranges import totals_around
from newstide.schemas import PLATFORM_COLUMNS, SLICE_COUNT, SLICE_MINUTES

POPULARITY_FINAL_AFTER = timedelta(minutes=SLICE_COUNT * SLICE_MINUTES)


def build_outlet_scorecard(news: DataFrame) -> DataFrame:
    """Compute each outlet's item and topic counts, active period, mean sentiment and exact median popularity."""
    outlet_stats = news.groupBy("source").agg(
        count("*").alias("n_items"),
        count_distinct("topic").alias("n_topics"),
        F.min("publish_date").alias("first_published"),
        F.max("publish_date").alias("last_published"),
        *pooled_totals(),
    )
    outlet_stats = outlet_stats.withColumn("avg_sentiment", pooled_mean()).drop(
        "score_sum", "n_scores"
    )

    keys = ["source", "platform"]
    histogram = cumulative_histogram(filter_known_popularity(news), keys, "popularity")
    medians = histogram.groupBy(*keys).agg(quantile("popularity", 0.5).alias("median"))
    pivot_exprs = [
        F.max(when(col("platform") == platform, col("median"))).alias(
            f"median_{column}"
        )
        for platform, column in PLATFORM_COLUMNS.items()
    ]
    return null_safe_join(
        outlet_stats, medians.groupBy("source").agg(*pivot_exprs), ["source"], "left"
    )


def trailing_popularity(
    news: DataFrame,
    platform: str = "Facebook",
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """For each item, compute the count and mean log popularity of its outlet's items within ``lookback``.

    Only items whose popularity was already final are included, to avoid leakage when used as a model feature.
    """
    popularity = col(PLATFORM_COLUMNS[platform])
    measures = {
        "history_n": when(popularity >= 0, 1).otherwise(0),
        "log_sum": log1p(greatest(popularity, lit(0))).cast("decimal(15,13)"),
    }
    has_source_and_date = col("source").isNotNull() & col("publish_date").isNotNull()
    totals = totals_around(
        news.filter(has_source_and_date),
        ["source"],
        -lookback,
        -POPULARITY_FINAL_AFTER,
        measures,
    )
    mean = try_divide(col("log_sum").cast("double"), "history_n").alias("history_mean")
    incomplete_items = news.filter(~has_source_and_date).select(
        "id_link", lit(0).cast("long").alias("history_n")
    )
    return totals.select("id_link", "history_n", mean).unionByName(
        incomplete_items, allowMissingColumns=True
    )
