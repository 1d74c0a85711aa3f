"""Data quality checks for the news and feedback tables, to run before relying on their metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    exists,
    get,
    isnull,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from newstide.functions.scores import finite_or_null
from newstide.operators.selection import STUDY_PERIOD, Period
from newstide.operators.series import ROW_KEY, merge_duplicate_series, pack_slices
from newstide.schemas import NOT_OBSERVED, PLATFORM_COLUMNS, SLICE_COLUMNS, SLICE_COUNT


def _is_blank(column: str) -> Column:
    return col(column).isNull() | ~col(column).rlike(r"\S")


def build_news_quality_report(
    news: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count the items that fail each quality check, per topic. An item may fail several checks."""
    is_untracked = has_invalid_popularity = lit(False)
    for popularity in map(col, PLATFORM_COLUMNS.values()):
        is_untracked |= popularity == NOT_OBSERVED
        has_invalid_popularity |= popularity.isNull() | (popularity < NOT_OBSERVED)
    checks = {
        "blank_title": _is_blank("title"),
        "blank_headline": _is_blank("headline"),
        "blank_source": _is_blank("source"),
        "no_date": col("publish_date").isNull(),
        "outside_period": ~period.holds(),
        "bad_sentiment": finite_or_null("sentiment_title").isNull()
        | finite_or_null("sentiment_headline").isNull(),
        "untracked": is_untracked,
        "bad_popularity": has_invalid_popularity,
    }
    failure_counts = [
        count_if(condition).alias(name) for name, condition in checks.items()
    ]
    return news.groupBy("topic").agg(count("*").alias("n_items"), *failure_counts)


def build_feedback_quality_report(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Report duplicates, conflicts, gaps, decreasing levels and orphan rows per platform and topic."""
    series = pack_slices(feedback).withColumn(
        "seen", F.filter("slices", lambda level: level >= 0)
    )
    first_observed = array_position("slices", get("seen", 0)).cast("int")
    checks = {
        "with_nulls": exists("slices", isnull),
        "never_seen": size("seen") == 0,
        "with_gaps": array_contains(
            F.slice("slices", first_observed, SLICE_COUNT), NOT_OBSERVED
        ),
        "with_drops": col("seen") != sort_array("seen"),
        "with_bad_levels": array_min("slices") < NOT_OBSERVED,
    }
    # Compare rows by a hash of their levels cast to string, so that only narrow rows are shuffled.
    flagged = series.select(
        *ROW_KEY,
        xxhash64(col("slices").cast("string")).alias("digest"),
        *(condition.alias(name) for name, condition in checks.items()),
    )
    item_stats = flagged.groupBy(*ROW_KEY).agg(
        count("*").alias("n_rows"),
        (F.min("digest") != F.max("digest")).alias("conflicting"),
        *(count_if(name).alias(name) for name in checks),
    )
    news_topics = news.select("id_link", struct("topic").alias("item"))
    is_orphan = col("item").isNull()
    has_topic_mismatch = ~is_orphan & ~col("item.topic").eqNullSafe(col("topic"))
    return (
        item_stats.join(news_topics, "id_link", "left")
        .groupBy("platform", "topic")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_items"),
            count_if("conflicting").alias("conflicting_items"),
            *(F.sum(name).alias(name) for name in checks),
            F.sum(col("n_rows") * is_orphan.cast("long")).alias("orphans"),
            F.sum(col("n_rows") * has_topic_mismatch.cast("long")).alias("other_topic"),
        )
    )


def reconcile_final_popularity(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Return series whose last level doesn't match the item's final popularity, with the reason in ``status``."""
    last_column = SLICE_COLUMNS[-1]
    series = merge_duplicate_series(feedback, [last_column]).withColumnRenamed(
        last_column, "last_level"
    )
    final_by_platform = map_from_arrays(
        lit(list(PLATFORM_COLUMNS)), array(*PLATFORM_COLUMNS.values())
    )
    joined = series.join(
        news.select("id_link", final_by_platform.alias("finals")), "id_link", "left"
    )
    joined = joined.withColumn("news_final", try_element_at("finals", "platform"))
    has_news_value, has_feedback_value = (
        coalesce(col(name) >= 0, lit(False)) for name in ("news_final", "last_level")
    )
    status = (
        when(col("finals").isNull(), "no_item")
        .when(has_feedback_value & ~has_news_value, "unknown_in_news")
        .when(has_news_value & ~has_feedback_value, "unknown_in_feedback")
        .when(has_news_value & (col("news_final") != col("last_level")), "differs")
    )
    return (
        joined.withColumn("status", status)
        .drop("finals")
        .filter(col("status").isNotNull())
    )
