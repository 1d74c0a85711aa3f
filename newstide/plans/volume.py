"""Queries on publication volume by topic, time and outlet."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators import outlets, volume
from newstide.operators.trend import fit_volume_trend
from newstide.plans import sql_terms as sql
from newstide.sources.tables import read_table


def news_count_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per topic in the study period."""
    return volume.count_by_topic(read_table(spark, data_dir, "news"))


NEWS_COUNT_BY_TOPIC_SQL = f"""
SELECT topic, count(*) AS nr_news FROM news WHERE {sql.IN_STUDY_PERIOD} GROUP BY topic
"""


def news_count_by_topic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per topic and day in the study period, ordered by day."""
    return volume.count_by_topic_day(read_table(spark, data_dir, "news"))


NEWS_COUNT_BY_TOPIC_DAY_SQL = f"""
SELECT topic, publish_date::DATE AS day, count(*) AS nr_news
FROM news WHERE {sql.IN_STUDY_PERIOD} GROUP BY ALL ORDER BY day
"""


def news_volume_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's smoothed daily volume, with its standard error and 95% confidence band."""
    return fit_volume_trend(volume.daily_counts(read_table(spark, data_dir, "news")))


def news_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's daily volume as a LOESS curve evaluated at 80 points."""
    return news_volume_trend_band(spark, data_dir).select("topic", "point", "x", "fit")


NEWS_VOLUME_TREND_SQL = f"""
WITH daily AS (
    SELECT topic, day - DATE '1970-01-01' AS number, nr_news AS y FROM ({NEWS_COUNT_BY_TOPIC_DAY_SQL})),
grid AS (
    SELECT topic, n, point::INT AS point, low + (high - low) * point / 79 AS x
    FROM (SELECT topic, count(*) AS n, min(number) AS low, max(number) AS high, unnest(range(80)) AS point
        FROM daily GROUP BY topic HAVING n >= 8)),
near AS (
    SELECT grid.*, y, number - x AS gap,
        row_number() OVER (PARTITION BY grid.topic, point ORDER BY abs(number - x)) AS place
    FROM grid JOIN daily ON grid.topic IS NOT DISTINCT FROM daily.topic),
weighted AS (
    SELECT *, gap / max(abs(gap)) FILTER (place = 3 * n // 4) OVER (PARTITION BY topic, point) AS u,
        pow(greatest(1 - pow(abs(u), 3), 0), 3) AS w
    FROM near),
centred AS (
    SELECT *, sum(w * u) OVER (PARTITION BY topic, point) / sum(w) OVER (PARTITION BY topic, point) AS mid,
        u - mid AS v
    FROM weighted),
moments AS (
    SELECT topic, point, x, min(mid) AS mid, sum(w) AS s0, sum(w * v ** 2) AS s2, sum(w * v ** 3) AS s3,
        sum(w * v ** 4) AS s4, sum(w * y) AS t0, sum(w * v * y) AS t1, sum(w * v ** 2 * y) AS t2
    FROM centred GROUP BY topic, point, x)
SELECT topic, point, x, t0 / s0 - mid * t1 / s2 + (mid * mid + mid * s3 / s2 - s2 / s0)
    * (t2 - t1 * s3 / s2 - t0 * s2 / s0) / (s4 - s3 * s3 / s2 - s2 * s2 / s0) AS fit
FROM moments
"""


def news_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, sentiment and popularity by topic, month and outlet, with subtotals and a grand total."""
    return volume.rollup(read_table(spark, data_dir, "news"))


NEWS_ROLLUP_SQL = f"""
SELECT (3 - grouping(topic) - grouping(month) - grouping(source))::INT AS level, topic, month, source,
    count(*) AS nr_news, count(DISTINCT source) AS n_sources, {sql.POOLED_MEAN} AS avg_sentiment,
    coalesce(sum(greatest(facebook, 0) + greatest(google_plus, 0) + greatest(linkedin, 0)), 0)::BIGINT
        AS total_popularity
FROM (SELECT *, date_trunc('month', publish_date)::DATE AS month FROM news)
GROUP BY ROLLUP (topic, month, source)
"""


def competing_news_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, count the other items on the same topic published within an hour of it."""
    return volume.count_competing_news(read_table(spark, data_dir, "news"))


COMPETING_NEWS_COUNT_SQL = """
SELECT item.id_link, count(*) - 1 AS n_competing,
    count(*) FILTER (rival.source IS DISTINCT FROM item.source) AS n_other_sources
FROM news item JOIN news rival ON rival.topic = item.topic AND rival.publish_date
    BETWEEN item.publish_date - INTERVAL 1 HOUR AND item.publish_date + INTERVAL 1 HOUR
GROUP BY item.id_link
"""


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each outlet's volume, topic count, sentiment and popularity."""
    return outlets.build_outlet_scorecard(read_table(spark, data_dir, "news"))


SOURCE_SCORECARD_SQL = f"""
SELECT source, count(*) AS n_items, count(DISTINCT topic) AS n_topics,
    min(publish_date) AS first_published, max(publish_date) AS last_published,
    {sql.POOLED_MEAN} AS avg_sentiment,
    median(facebook) FILTER (facebook >= 0) AS median_facebook,
    median(google_plus) FILTER (google_plus >= 0) AS median_google_plus,
    median(linkedin) FILTER (linkedin >= 0) AS median_linkedin
FROM news GROUP BY source
"""


def source_trailing_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, compute its outlet's trailing 30-day popularity from values final at publication time."""
    return outlets.trailing_popularity(read_table(spark, data_dir, "news"))


SOURCE_TRAILING_POPULARITY_SQL = """
SELECT item.id_link, count(past.id_link) AS history_n, avg(ln(1 + past.facebook)) AS history_mean
FROM news item LEFT JOIN (FROM news WHERE facebook >= 0) past
    ON past.source = item.source AND past.publish_date
        BETWEEN item.publish_date - INTERVAL 30 DAY AND item.publish_date - INTERVAL 48 HOUR
GROUP BY item.id_link
"""
