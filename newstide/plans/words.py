"""Word frequency and trend queries over titles and headlines."""

from pyspark.sql import DataFrame, SparkSession

from newstide.functions.times import publish_day
from newstide.jobs import layouts
from newstide.operators import word_counts, word_trends
from newstide.plans import sql_terms as sql
from newstide.plans.inputs import load_news_texts
from newstide.session import create_scratch_dir
from newstide.sources.stored import VersionedOutput
from newstide.sources.tables import read_stop_words


def clean_and_tokenize_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each title and headline, and tokenize it for word counts and co-occurrence pairs."""
    return word_counts.tokenize_news(load_news_texts(spark, data_dir))


CLEAN_AND_TOKENIZE_NEWS_SQL = f"""
SELECT id_link, field, {sql.clean_text("text")} AS cleaned, {sql.words("text")} AS words,
    list_sort([piece FOR piece IN list_distinct(string_split(lower(coalesce(cleaned, '')), ' '))
        IF piece <> '']) AS pieces
FROM {sql.texts()}
"""


def word_count_total(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish overall word counts for titles and for headlines, sorted by descending count."""
    counts_df = word_counts.sort_by_count(
        word_counts.count_words(load_news_texts(spark, data_dir))
    )
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "word_count_total")
    )
    target.publish(lambda path: layouts.write_total_counts(counts_df, path))
    return counts_df


WORD_COUNT_TOTAL_SQL = f"""
SELECT field, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, word) - 1 AS position,
    word, count(*) AS count
FROM {sql.word_occurrences()} GROUP BY field, word
"""


def _ranked_counts_sql(key: str, name: str) -> str:
    return f"""
SELECT field, {key} AS {name}, word, count(*) AS count,
    row_number() OVER (PARTITION BY field, {key} ORDER BY count(*) DESC, word) AS rank
FROM {sql.word_occurrences()} GROUP BY field, {key}, word
"""


def word_count_by_publish_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ranked word counts per publication timestamp."""
    sorted_counts = word_counts.sorted_word_counts_by_key(
        load_news_texts(spark, data_dir), "publish_date"
    )
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "word_count_by_publish_time")
    )
    target.publish(lambda path: layouts.write_counts_by_time(sorted_counts, path))
    return sorted_counts.ranked()


WORD_COUNT_BY_PUBLISH_TIME_SQL = _ranked_counts_sql("publish_date", "publish_date")


def word_count_by_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ranked word counts per topic, for end users and downstream jobs."""
    sorted_counts = word_counts.sorted_word_counts_by_key(
        load_news_texts(spark, data_dir), "topic"
    )
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "word_count_by_topic")
    )
    target.publish(lambda path: layouts.write_counts_by_topic(sorted_counts, path))
    return sorted_counts.ranked()


WORD_COUNT_BY_TOPIC_SQL = _ranked_counts_sql("topic", "topic")


def word_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked word counts per calendar day."""
    news_df = load_news_texts(spark, data_dir).withColumn("day", publish_day())
    return word_counts.sorted_word_counts_by_key(news_df, "day").ranked()


WORD_COUNT_BY_DAY_SQL = _ranked_counts_sql("publish_date::DATE", "day")


def top_words_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 title and headline words per topic, with the number of items using each."""
    return word_counts.top_words(
        word_counts.count_words_and_items(load_news_texts(spark, data_dir), ["topic"])
    )


TOP_WORDS_PER_TOPIC_SQL = f"SELECT * FROM {sql.top_words()}"


def title_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the title bigrams and trigrams that occur in at least two items of a topic."""
    return word_counts.count_phrases(load_news_texts(spark, data_dir))


TITLE_PHRASE_COUNTS_SQL = f"""
WITH starts AS (
    SELECT id_link, topic, words, generate_subscripts(words, 1) AS start
    FROM (SELECT *, {sql.words("title")} AS words FROM news))
SELECT topic, array_to_string(words[start:start + size - 1], ' ') AS phrase, size,
    count(*) AS count, count(DISTINCT id_link) AS n_items
FROM (SELECT *, unnest([2, 3]) AS size FROM starts)
WHERE start + size - 1 <= len(words) GROUP BY ALL HAVING n_items >= 2
"""


def trending_words_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 trending title words per topic and day, relative to the previous 7 days."""
    return word_trends.trending_words(
        load_news_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )


TRENDING_WORDS_DAILY_SQL = f"""
WITH daily AS (
    SELECT topic, publish_date::DATE AS day, word, count(*) AS n_today
    FROM {sql.CONTENT_WORDS} WHERE publish_date IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(n_today), 0)::BIGINT FROM daily past
        WHERE past.topic IS NOT DISTINCT FROM daily.topic AND past.word = daily.word
            AND daily.day - past.day BETWEEN 1 AND 7) AS n_before
    FROM daily WHERE n_today >= 2)
SELECT *, 7 * n_today / (n_before + 1) AS score,
    row_number() OVER (PARTITION BY topic, day ORDER BY score DESC, word)::INT AS rank
FROM compared QUALIFY rank <= 10
"""


def distinctive_words_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top 100 headline words by smoothed frequency ratio to all other topics."""
    return word_trends.distinctive_words(load_news_texts(spark, data_dir))


DISTINCTIVE_WORDS_PER_TOPIC_SQL = f"""
WITH counts AS (
    SELECT topic, word, count(*) AS count_in,
        (sum(count(*)) OVER (PARTITION BY word) - count(*))::BIGINT AS count_out,
        sum(count(*)) OVER (PARTITION BY topic) AS inside,
        sum(count(*)) OVER () - inside AS outside, count(DISTINCT word) OVER () AS n_words
    FROM {sql.word_occurrences()} WHERE field = 'headline' AND topic IS NOT NULL GROUP BY topic, word)
SELECT topic, word, count_in, count_out,
    (count_in + 1) / (inside + n_words) / ((count_out + 1) / (outside + n_words)) AS ratio,
    row_number() OVER (PARTITION BY topic ORDER BY (count_in + 1) / (count_out + 1) DESC, word)::INT
        AS rank
FROM counts QUALIFY rank <= 100
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token, distinct word, new word and cumulative vocabulary counts per topic and day."""
    return word_trends.vocabulary_growth(load_news_texts(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"""
WITH dated AS (
    SELECT topic, word, publish_date::DATE AS day, min(day) OVER (PARTITION BY topic, word) AS debut
    FROM {sql.word_occurrences()} WHERE publish_date IS NOT NULL),
daily AS (
    SELECT topic, day, count(*) AS n_tokens, count(DISTINCT word) AS n_words,
        count(DISTINCT word) FILTER (day = debut) AS new_words
    FROM dated GROUP BY ALL)
SELECT *, sum(new_words) OVER (PARTITION BY topic ORDER BY day)::BIGINT AS vocabulary_size FROM daily
"""


def word_popularity_and_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sentiment and log popularity per title word, with the topic's mean log popularity."""
    return word_trends.word_popularity(load_news_texts(spark, data_dir))


WORD_POPULARITY_AND_SENTIMENT_SQL = f"""
WITH known AS (
    SELECT *, avg(ln(1 + popularity)) OVER (PARTITION BY platform, topic) AS topic_mean
    FROM {sql.NEWS_BY_PLATFORM} WHERE popularity >= 0)
SELECT platform, topic, word, count(*) AS n_items, avg(ln(1 + popularity)) AS mean_log_popularity,
    min(topic_mean) AS topic_mean, avg({sql.finite_or_null("sentiment_title")}) AS avg_sentiment
FROM (SELECT *, unnest(list_distinct({sql.words("title")})) AS word FROM known)
GROUP BY ALL HAVING n_items >= 10
"""
