"""Queries that read and write CSV files.

Raw input files are stored in the archive tables ``news_csv`` and ``feedback_csv``. These queries
restore the files from the archive and run the same jobs that process a directory of new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newstide.jobs import early_popularity, exploration, main_batch
from newstide.jobs.ingest import FeedbackIngest, NewsIngest
from newstide.plans import features, pairs, popularity, sentiment, volume, words
from newstide.plans import sql_terms as sql
from newstide.plans.inputs import restore_archived_files
from newstide.schemas import NEWS_SCHEMA
from newstide.session import create_scratch_dir
from newstide.sources import feedback_files, news_files
from newstide.sources.csv_files import read_csv, write_csv
from newstide.sources.stored import VersionedOutput
from newstide.sources.tables import read_stop_words, read_table


def _table_dir_for_files(restored_dir: str, output: str) -> str:
    """Return a separate table directory per restore, since each one is a full archive snapshot."""
    return f"{output}/loaded/{restored_dir.rpartition('/')[2]}"


def news_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw news files into a typed table and quarantine invalid records."""
    output = output or create_scratch_dir(spark, "news_csv_ingest")
    restored_dir = restore_archived_files(spark, data_dir, output, "news")
    return NewsIngest(spark, _table_dir_for_files(restored_dir, output)).load(
        f"{restored_dir}/news"
    )


NEWS_CSV_INGEST_SQL = f"SELECT * FROM {sql.ACCEPTED_NEWS}"


def feedback_fileset_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw feedback files into one table, parsing platform and topic from the file names."""
    output = output or create_scratch_dir(spark, "feedback_fileset_ingest")
    restored_dir = restore_archived_files(spark, data_dir, output, "feedback")
    return FeedbackIngest(spark, _table_dir_for_files(restored_dir, output)).load(
        f"{restored_dir}/feedback"
    )


FEEDBACK_FILESET_INGEST_SQL = (
    f"SELECT platform, topic, id_link, slices FROM {sql.ACCEPTED_FEEDBACK}"
)


def csv_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived records by file and outcome: clean, loaded with bad values, or reject reason."""
    news_records = news_files.parse_archived_records(
        read_table(spark, data_dir, "news_csv", spread=True)
    )
    parsed_lines = feedback_files.parse_lines(
        read_table(spark, data_dir, "feedback_csv", spread=True)
    )
    validated_lines = feedback_files.validate_lines(parsed_lines)
    news_counts = news_files.count_outcomes(news_records).select(
        lit("news").alias("kind"), "*"
    )
    feedback_counts = feedback_files.count_outcomes(validated_lines).select(
        lit("feedback").alias("kind"), "*"
    )
    return news_counts.unionByName(feedback_counts).withColumnRenamed(
        "count", "n_records"
    )


CSV_INGEST_AUDIT_SQL = f"""
SELECT 'news' AS kind, file_path,
    CASE WHEN fields[1] = 'IDLink' THEN 'header'
        WHEN len(fields) <> 11 THEN 'wrong_width'
        WHEN id_link IS NULL THEN 'bad_id'
        WHEN list_count(fields[6:]) > list_count([epoch(publish_date), sentiment_title,
            sentiment_headline, facebook, google_plus, linkedin]) THEN 'bad_value'
        ELSE 'clean' END AS outcome,
    count(*) AS n_records
FROM {sql.NEWS_RECORDS} GROUP BY ALL
UNION ALL
SELECT 'feedback', file_path,
    CASE WHEN platform IS NULL THEN 'unknown_file'
        WHEN is_header THEN 'header'
        WHEN len(cells) <> width THEN 'wrong_width'
        WHEN id_link IS NULL THEN 'bad_id'
        WHEN len([cell FOR cell IN cells[2:] IF cell <> '']) > list_count(slices) THEN 'bad_value'
        ELSE 'clean' END,
    count(*)
FROM {sql.FEEDBACK_LINES} GROUP BY ALL
"""


def news_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the news table to CSV and read it back."""
    news = read_table(spark, data_dir, "news", spread=True)
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "news_csv_round_trip")
    )
    return read_csv(
        spark, target.publish(lambda path: write_csv(news, path)), NEWS_SCHEMA
    )


NEWS_CSV_ROUND_TRIP_SQL = "SELECT * FROM news"


def early_popularity_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish first-hour and first-day mean popularity directly from the raw feedback files."""
    output = output or create_scratch_dir(spark, "early_popularity_from_files")
    restored_dir = restore_archived_files(spark, data_dir, output, "feedback")
    return early_popularity.run(spark, f"{restored_dir}/feedback", f"{output}/results")


EARLY_POPULARITY_FROM_FILES_SQL = f"""
SELECT platform, topic, id_link, len(slices)::INT AS n_slices, {sql.mean_level(1, 3)} AS hour_mean,
    {sql.mean_level(1, 72)} AS day_mean
FROM {sql.ACCEPTED_FEEDBACK}
"""

# CTE that shadows the news table. IDs are reassigned because each accepted record is a separate item.
_INGESTED_NEWS_SQL = f"""
WITH news AS MATERIALIZED (SELECT * REPLACE (row_number() OVER () AS id_link) FROM {sql.ACCEPTED_NEWS})
"""


def main_batch_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute word counts, means, sentiment and co-occurrence from raw files; summarize each output."""
    output = output or create_scratch_dir(spark, "main_batch_run")
    restored_dir = restore_archived_files(spark, data_dir, output, "news", "feedback")
    return main_batch.run(spark, restored_dir, f"{output}/results")


MAIN_BATCH_RUN_SQL = f"""{_INGESTED_NEWS_SQL}, means AS ({EARLY_POPULARITY_FROM_FILES_SQL})
SELECT task, output, count(*) AS n_rows, coalesce(sum(value), 0) AS total FROM (
    SELECT 1 AS task, 'total_' || field AS output, count::DOUBLE AS value
        FROM ({words.WORD_COUNT_TOTAL_SQL})
    UNION ALL SELECT 1, 'per_date_' || field, count FROM ({words.WORD_COUNT_BY_PUBLISH_TIME_SQL})
    UNION ALL SELECT 1, 'per_topic_' || field, count FROM ({words.WORD_COUNT_BY_TOPIC_SQL})
    UNION ALL SELECT 2, platform || '_hour', hour_mean FROM means
    UNION ALL SELECT 2, platform || '_day', day_mean FROM means
    UNION ALL SELECT 3, 'topic_sentiment_summary', total_sum_sentiment
        FROM ({sentiment.TOPIC_SENTIMENT_SUMMARY_SQL})
    UNION ALL SELECT 4, topic || '_' || field, sum(count)
        FROM ({pairs.COOCCURRENCE_MATRICES_SQL}) GROUP BY field, topic, word1)
GROUP BY ALL
"""


def exploration_batch_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute box plots, volume, trend and features from raw news files; summarize each output."""
    output = output or create_scratch_dir(spark, "exploration_batch_run")
    restored_dir = restore_archived_files(spark, data_dir, output, "news")
    return exploration.run(
        spark, restored_dir, f"{output}/results", read_stop_words(spark, data_dir)
    )


EXPLORATION_BATCH_RUN_SQL = f"""{_INGESTED_NEWS_SQL}
SELECT output, n_rows, coalesce(total, 0) AS total FROM (
    SELECT 'popularity_box_by_hour' AS output, count(*) AS n_rows, sum(median) AS total
        FROM ({popularity.POPULARITY_BOX_BY_HOUR_SQL})
    UNION ALL SELECT 'popularity_box_by_weekday', count(*), sum(median)
        FROM ({popularity.POPULARITY_BOX_BY_WEEKDAY_SQL})
    UNION ALL SELECT 'news_count_by_topic', count(*), sum(nr_news)
        FROM ({volume.NEWS_COUNT_BY_TOPIC_SQL})
    UNION ALL SELECT 'news_count_by_topic_day', count(*), sum(nr_news)
        FROM ({volume.NEWS_COUNT_BY_TOPIC_DAY_SQL})
    UNION ALL SELECT 'news_volume_trend', count(*), sum(fit) FROM ({volume.NEWS_VOLUME_TREND_SQL})
    UNION ALL SELECT 'bag_of_words_features', count(DISTINCT seq), sum(tf)
        FROM ({features.BAG_OF_WORDS_FEATURES_SQL}))
"""
