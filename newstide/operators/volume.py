"""Publication volume by topic, day, month and source, and in a time window around each item."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    greatest,
    grouping_id,
    lit,
)

from newstide.functions.scores import pooled_mean, pooled_totals
from newstide.functions.times import publish_day, publish_month
from newstide.operators.selection import (
    STUDY_PERIOD,
    Period,
    filter_day_range,
    filter_date_not_null,
    filter_topic_not_null,
)
from newstide.operators.time_ranges import totals_around
from newstide.schemas import PLATFORM_COLUMNS
from newstide.session import run_concurrently


def count_by_topic(news: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    return (
        filter_day_range(news, period).groupBy("topic").agg(count("*").alias("nr_news"))
    )


def daily_counts(news: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Count items per topic and day. Days without items are omitted."""
    grouped = filter_day_range(news, period).groupBy(
        "topic", publish_day().alias("day")
    )
    return grouped.agg(count("*").alias("nr_news"))


def count_by_topic_day(news: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return ``daily_counts`` sorted by day and topic."""
    return daily_counts(news, period).orderBy("day", "topic")


def rollup(news: DataFrame) -> DataFrame:
    """Roll up volume, sentiment and popularity from topic, month and source (level 3) to a grand total (level 0)."""
    popularity = sum(greatest(column, lit(0)) for column in PLATFORM_COLUMNS.values())
    # Pre-aggregate at the finest grain so that only aggregated rows are expanded for the subtotals.
    pre_aggregated = news.groupBy(
        "topic", publish_month().alias("month"), "source"
    ).agg(
        count("*").alias("nr_news"),
        F.sum(popularity).alias("total_popularity"),
        *pooled_totals(),
    )
    measures = ("nr_news", "total_popularity", "score_sum", "n_scores")
    # A zero-count row ensures that empty input still produces a grand total.
    zero_row = news.sparkSession.sql("SELECT 0L AS nr_news, 0L AS total_popularity")
    totals = (
        pre_aggregated.unionByName(zero_row, allowMissingColumns=True)
        .withColumn("outlet", col("source"))
        .rollup("topic", "month", "source")
        .agg(
            (3 - bit_count(grouping_id())).alias("level"),
            count_distinct("outlet").alias("n_sources"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .filter("nr_news > 0 OR level = 0")
        .withColumn("avg_sentiment", pooled_mean())
    )
    return totals.select(
        *("level", "topic", "month", "source"),
        *("nr_news", "n_sources", "avg_sentiment", "total_popularity"),
    )


def count_competing_news(
    news: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """For each item, count other same-topic items within ``max_gap``, in total and from other sources."""
    items = filter_date_not_null(filter_topic_not_null(news))
    count_jobs = [
        partial(
            totals_around, items, ["topic"], -max_gap, max_gap, {"n_topic": lit(1)}
        ),
        partial(
            totals_around,
            items,
            ["topic", "source"],
            -max_gap,
            max_gap,
            {"n_outlet": lit(1)},
        ),
    ]
    topic_counts, source_counts = run_concurrently(news.sparkSession, count_jobs)
    return topic_counts.join(source_counts, "id_link").select(
        "id_link",
        (col("n_topic") - 1).alias("n_competing"),
        (col("n_topic") - col("n_outlet")).alias("n_other_sources"),
    )
