"""Queries that replay the tables through the streaming jobs and return each job's final result."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators.cooccurrence import title_vocabulary
from newstide.plans import sql_terms as sql
from newstide.session import create_scratch_dir
from newstide.sources.streams import replay
from newstide.sources.tables import read_table
from newstide.streaming.feed import StreamingCooccurrence, IncrementalTopicSentiment
from newstide.streaming.job import StreamJob
from newstide.streaming.news import (
    PublishingBursts,
    SlidingVolumeAndSentiment,
    TopicWordCounts,
)
from newstide.streaming.readings import (
    CollectionMonitor,
    FirstHourPopularity,
    LatestPopularity,
    PopularityAlerts,
)


def _run_on_replayed_tables(job: StreamJob, data_dir: str, *tables: str) -> DataFrame:
    return job.catch_up(
        *(replay(job.spark, data_dir, table, job.folder) for table in tables)
    )


def stream_word_counts_by_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update per-topic word counts as news items arrive."""
    job = TopicWordCounts(spark, output or create_scratch_dir(spark, "word_counts"))
    return _run_on_replayed_tables(job, data_dir, "news")


STREAM_WORD_COUNTS_BY_TOPIC_SQL = f"""
SELECT field, topic, word, count(*) AS count, max(publish_date) AS last_published
FROM {sql.word_occurrences()} GROUP BY ALL
"""


def stream_hourly_volume_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each topic's volume and sentiment over six-hour windows that slide every hour."""
    job = SlidingVolumeAndSentiment(
        spark, output or create_scratch_dir(spark, "volume_and_sentiment")
    )
    return _run_on_replayed_tables(job, data_dir, "news")


STREAM_HOURLY_VOLUME_SENTIMENT_SQL = f"""
SELECT topic, window_start, count(*) AS nr_news, {sql.POOLED_MEAN} AS avg_sentiment
FROM (SELECT *, date_trunc('hour', publish_date) - unnest(range(6)) * INTERVAL 1 HOUR AS window_start
    FROM news WHERE publish_date IS NOT NULL)
GROUP BY ALL
"""


def stream_source_publishing_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect publishing bursts: sessions of an outlet's items on a topic, with gaps under six hours."""
    job = PublishingBursts(spark, output or create_scratch_dir(spark, "bursts"))
    return _run_on_replayed_tables(job, data_dir, "news")


STREAM_SOURCE_PUBLISHING_BURSTS_SQL = """
WITH gaps AS (
    SELECT source, topic, publish_date, publish_date >= INTERVAL 6 HOUR
        + lag(publish_date) OVER (PARTITION BY source, topic ORDER BY publish_date) AS opens
    FROM news WHERE source IS NOT NULL AND topic IS NOT NULL AND publish_date IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source, topic ORDER BY publish_date) AS burst
    FROM gaps)
SELECT source, topic, min(publish_date) AS first_published, max(publish_date) AS last_published,
    count(*) AS n_items
FROM numbered GROUP BY source, topic, burst HAVING n_items >= 2
"""


def stream_cooccurrence_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the distinct news feed items in which each pair of the archive's top title words co-occurs."""
    top_words = title_vocabulary(read_table(spark, data_dir, "news", spread=True))
    job = StreamingCooccurrence(
        spark, output or create_scratch_dir(spark, "cooccurrence"), top_words
    )
    return _run_on_replayed_tables(job, data_dir, "news_feed")


STREAM_COOCCURRENCE_COUNTS_SQL = f"""
WITH held AS (
    SELECT DISTINCT delivery_id, id_link, topic, word FROM {sql.word_occurrences("news_feed")}
    SEMI JOIN {sql.top_words()} USING (field, topic, word) WHERE field = 'title' AND NOT retracted)
SELECT a.topic, a.word AS word1, b.word AS word2, count(DISTINCT a.id_link) AS count
FROM held a JOIN held b ON a.delivery_id = b.delivery_id AND a.word < b.word GROUP BY ALL
"""


def stream_revised_topic_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the topic sentiment summary on corrections, topic changes and retractions."""
    job = IncrementalTopicSentiment(
        spark, output or create_scratch_dir(spark, "topic_sentiment")
    )
    return _run_on_replayed_tables(job, data_dir, "news_feed")


STREAM_REVISED_TOPIC_SENTIMENT_SQL = f"""
SELECT topic, count(*) AS n_items, {sql.POOLED_SUM} AS total_sum_sentiment,
    {sql.POOLED_MEAN} AS avg_sentiment
FROM {sql.CURRENT_VERSIONS} WHERE NOT retracted GROUP BY topic
"""


def stream_latest_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest popularity per item and platform, handling out-of-order readings."""
    job = LatestPopularity(
        spark, output or create_scratch_dir(spark, "latest_popularity")
    )
    return _run_on_replayed_tables(job, data_dir, "feedback_readings")


STREAM_LATEST_POPULARITY_SQL = """
SELECT id_link, platform, reading_id, read_at, popularity FROM feedback_readings WHERE popularity >= 0
QUALIFY row_number() OVER (PARTITION BY id_link, platform ORDER BY read_at DESC, reading_id DESC) = 1
"""


def stream_reading_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor feedback collection in 20-minute tumbling windows, tracking late readings separately."""
    job = CollectionMonitor(
        spark, output or create_scratch_dir(spark, "reading_windows")
    )
    return _run_on_replayed_tables(job, data_dir, "feedback_readings")


STREAM_READING_WINDOWS_SQL = """
SELECT platform, time_bucket(INTERVAL 20 MINUTE, read_at) AS window_start,
    count(*) FILTER (on_time) AS n_readings,
    count(*) FILTER (on_time AND coalesce(popularity, -1) < 0) AS n_failed,
    count(DISTINCT id_link) FILTER (on_time) AS n_items,
    max(popularity) FILTER (on_time AND popularity >= 0) AS max_popularity,
    count(*) FILTER (NOT on_time) AS n_late
FROM (SELECT DISTINCT *, received_at <= read_at + INTERVAL 1 HOUR AS on_time FROM feedback_readings)
GROUP BY ALL
"""


def stream_first_hour_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the news and readings streams to compute each item's first-hour popularity."""
    job = FirstHourPopularity(spark, output or create_scratch_dir(spark, "first_hour"))
    return _run_on_replayed_tables(job, data_dir, "news", "feedback_readings")


STREAM_FIRST_HOUR_JOIN_SQL = """
SELECT id_link, platform, topic, count(DISTINCT reading_id) AS n_readings,
    min(read_at) AS first_read_at, max(popularity) AS max_popularity
FROM feedback_readings JOIN news USING (id_link)
WHERE popularity >= 0 AND read_at BETWEEN publish_date AND publish_date + INTERVAL 1 HOUR
GROUP BY ALL
"""


def stream_popularity_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per popularity threshold (100, 1,000, 10,000) that an item reaches on a platform."""
    news = read_table(spark, data_dir, "news")
    job = PopularityAlerts(spark, output or create_scratch_dir(spark, "alerts"), news)
    return _run_on_replayed_tables(job, data_dir, "feedback_readings")


STREAM_POPULARITY_ALERTS_SQL = """
SELECT id_link, platform, threshold, read_at AS reached_at, popularity, topic, title
FROM (SELECT *, unnest([100, 1000, 10000])::BIGINT AS threshold FROM feedback_readings)
LEFT JOIN news USING (id_link) WHERE popularity >= threshold
QUALIFY row_number() OVER (PARTITION BY id_link, platform, threshold ORDER BY read_at, reading_id) = 1
"""
