"""Data quality checks for the news and feedback tables."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators import quality
from newstide.plans import sql_terms as sql
from newstide.sources.tables import read_table


def news_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items that downstream analyses would drop or misinterpret, by topic and issue type."""
    return quality.build_news_quality_report(read_table(spark, data_dir, "news"))


NEWS_QUALITY_REPORT_SQL = f"""
SELECT topic, count(*) AS n_items,
    count(*) FILTER (regexp_full_match(coalesce(title, ''), '[{sql.WHITESPACE_CHARS}]*')) AS blank_title,
    count(*) FILTER (regexp_full_match(coalesce(headline, ''), '[{sql.WHITESPACE_CHARS}]*')) AS blank_headline,
    count(*) FILTER (regexp_full_match(coalesce(source, ''), '[{sql.WHITESPACE_CHARS}]*')) AS blank_source,
    count(*) - count(publish_date) AS no_date,
    count(*) FILTER (NOT {sql.IN_STUDY_PERIOD}) AS outside_period,
    count(*) - count(*) FILTER (isfinite(sentiment_title) AND isfinite(sentiment_headline))
        AS bad_sentiment,
    count(*) FILTER (-1 IN (facebook, google_plus, linkedin)) AS untracked,
    count(*) - count(*) FILTER (facebook >= -1 AND google_plus >= -1 AND linkedin >= -1)
        AS bad_popularity
FROM news GROUP BY topic
"""


def feedback_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, conflicts, gaps, decreasing values and orphan rows per platform and topic."""
    feedback = read_table(spark, data_dir, "feedback", spread=True)
    return quality.build_feedback_quality_report(
        feedback, read_table(spark, data_dir, "news")
    )


FEEDBACK_QUALITY_REPORT_SQL = f"""
WITH checked AS (
    SELECT series.*, news.id_link IS NOT NULL AS known, news.topic AS news_topic,
        count(DISTINCT slices) OVER (PARTITION BY platform, series.topic, series.id_link) AS versions,
        [{{level: slices[k], record: list_max(slices[:k - 1])}} FOR k IN range(2, 145)] AS steps
    FROM {sql.PACKED_FEEDBACK} series LEFT JOIN news ON news.id_link = series.id_link)
SELECT platform, topic, count(*) AS n_rows, count(DISTINCT id_link) AS n_items,
    count(DISTINCT id_link) FILTER (versions > 1) AS conflicting_items,
    count(*) FILTER (list_count(slices) < 144) AS with_nulls,
    count(*) FILTER (coalesce(list_max(slices), -1) < 0) AS never_seen,
    count(*) FILTER (list_bool_or([s.level = -1 AND s.record >= 0 FOR s IN steps])) AS with_gaps,
    count(*) FILTER (list_bool_or([s.level >= 0 AND s.level < s.record FOR s IN steps])) AS with_drops,
    count(*) FILTER (list_min(slices) < -1) AS with_bad_levels,
    count(*) FILTER (NOT known) AS orphans,
    count(*) FILTER (known AND news_topic IS DISTINCT FROM topic) AS other_topic
FROM checked GROUP BY ALL
"""


def final_popularity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series whose last slice does not match the final popularity in the news table."""
    feedback = read_table(spark, data_dir, "feedback")
    news = read_table(spark, data_dir, "news")
    return quality.reconcile_final_popularity(feedback, news)


FINAL_POPULARITY_RECONCILIATION_SQL = f"""
SELECT id_link, platform, last_level, popularity AS news_final,
    CASE WHEN id_link NOT IN (SELECT id_link FROM news) THEN 'no_item'
        WHEN last_level >= 0 AND coalesce(popularity, -1) < 0 THEN 'unknown_in_news'
        WHEN popularity >= 0 AND coalesce(last_level, -1) < 0 THEN 'unknown_in_feedback'
        WHEN popularity >= 0 AND last_level >= 0 AND popularity <> last_level THEN 'differs'
    END AS status
FROM (SELECT id_link, platform, max(ts144) AS last_level FROM feedback GROUP BY ALL)
LEFT JOIN {sql.NEWS_BY_PLATFORM} USING (id_link, platform)
WHERE status IS NOT NULL
"""
