"""Queries on the sentiment of titles and headlines."""

from pyspark.sql import DataFrame, SparkSession

from newstide.jobs import layouts
from newstide.operators import sentiment
from newstide.plans import sql_terms as sql
from newstide.session import checkpoint, create_scratch_dir
from newstide.sources.stored import VersionedOutput
from newstide.sources.tables import read_table


def topic_sentiment_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each topic's total and mean sentiment, with title and headline scores pooled."""
    summary = checkpoint(
        sentiment.sentiment_summary(read_table(spark, data_dir, "news"))
    )
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "topic_sentiment_summary")
    )
    target.publish(lambda path: layouts.write_sentiment_summary(summary, path))
    return summary


TOPIC_SENTIMENT_SUMMARY_SQL = f"""
SELECT topic, {sql.POOLED_SUM} AS total_sum_sentiment, {sql.POOLED_MEAN} AS avg_sentiment
FROM news GROUP BY topic
"""


def sentiment_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title and headline sentiment separately for each topic."""
    return sentiment.sentiment_by_field(read_table(spark, data_dir, "news"))


SENTIMENT_BY_FIELD_SQL = f"""
SELECT topic,
    count(title) AS title_n, coalesce(sum(title), 0) AS title_sum, avg(title) AS title_avg,
    count(headline) AS headline_n, coalesce(sum(headline), 0) AS headline_sum,
    avg(headline) AS headline_avg
FROM (SELECT topic, {sql.finite_or_null("sentiment_title")} AS title,
    {sql.finite_or_null("sentiment_headline")} AS headline FROM news)
GROUP BY topic
"""


def daily_sentiment_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's daily sentiment and seven-day moving average over the study period."""
    return sentiment.moving_average(read_table(spark, data_dir, "news"))


DAILY_SENTIMENT_MOVING_AVERAGE_SQL = """
WITH scores AS (
    SELECT * FROM (SELECT topic, publish_date::DATE AS day,
        unnest([sentiment_title, sentiment_headline]) AS score FROM news)
    WHERE isfinite(score)),
calendar AS (
    SELECT topic,
        unnest(generate_series(DATE '2015-11-10', DATE '2016-07-07', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT topic FROM news))
SELECT calendar.topic, calendar.day, count(score) FILTER (scores.day = calendar.day) AS n_scores,
    avg(score) FILTER (scores.day = calendar.day) AS day_avg, avg(score) AS week_avg
FROM calendar LEFT JOIN scores
    ON scores.topic IS NOT DISTINCT FROM calendar.topic AND calendar.day - scores.day BETWEEN 0 AND 6
GROUP BY ALL
"""


def popularity_by_sentiment_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean log popularity by title sentiment decile for each platform and topic."""
    return sentiment.popularity_by_band(read_table(spark, data_dir, "news"))


POPULARITY_BY_SENTIMENT_BAND_SQL = f"""
WITH banded AS (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY platform, topic ORDER BY sentiment_title) - 1)
        // count(*) OVER (PARTITION BY platform, topic))::INT AS band
    FROM {sql.NEWS_BY_PLATFORM} WHERE popularity >= 0 AND isfinite(sentiment_title))
SELECT platform, topic, band, count(*) AS n_items, min(sentiment_title) AS min_score,
    max(sentiment_title) AS max_score, avg(ln(1 + popularity)) AS mean_log_popularity
FROM banded GROUP BY ALL
"""
