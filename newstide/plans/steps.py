"""Individual batch job steps exposed as queries, for inspecting or reusing intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from newstide.functions import normalization
from newstide.functions.levels import log_popularity
from newstide.functions.text import words
from newstide.functions.times import (
    publish_day,
    publish_hour,
    publish_weekday,
    weekday_name,
)
from newstide.graph.word_graph import symmetrize_edges
from newstide.jobs import layouts
from newstide.operators import (
    bag_of_words,
    cooccurrence,
    selection,
    series,
    word_counts,
)
from newstide.operators.popularity import LOG_LIMITS
from newstide.plans import inputs
from newstide.plans import sql_terms as sql
from newstide.plans.features import (
    BAG_OF_WORDS_FEATURES_SQL,
    PRUNE_SPARSE_TERMS_BY_TOPIC_SQL,
)
from newstide.plans.files import EARLY_POPULARITY_FROM_FILES_SQL
from newstide.plans.pairs import COOCCURRENCE_MATRICES_SQL
from newstide.plans.series import EARLY_POPULARITY_MEANS_SQL
from newstide.plans.words import WORD_COUNT_TOTAL_SQL
from newstide.schemas import SLICE_COLUMNS, SLICE_COUNT
from newstide.session import create_scratch_dir
from newstide.sources import feedback_files, news_files
from newstide.sources.csv_files import read_matrix_rows, write_matrices
from newstide.sources.stored import VersionedOutput
from newstide.sources.tables import read_table


def scan_feedback_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the raw feedback files into a wide table like ``feedback``, padding shorter series with nulls."""
    output = output or create_scratch_dir(spark, "scan_feedback_csv")
    files = inputs.restore_archived_files(spark, data_dir, output, "feedback")
    feedback = feedback_files.scan_feedback_fileset(spark, files)
    (max_slices,) = feedback.agg(greatest(F.max("n_slices"), lit(SLICE_COUNT))).first()
    return series.wide(feedback.select(*series.ROW_KEY, "slices"), max_slices)


SCAN_FEEDBACK_CSV_SQL = rf"""
SELECT id_link, platform, topic, COLUMNS('^0*(\d+)$') AS 'ts\1' FROM (
    PIVOT (
        SELECT * EXCLUDE (slices, slice_no), printf('%06d', slice_no) AS place, slices[slice_no] AS level
        FROM (SELECT *, unnest(generate_series(1, greatest(len(slices), {SLICE_COUNT}))) AS slice_no
            FROM (SELECT line_id, id_link, platform, topic, slices FROM {sql.ACCEPTED_FEEDBACK})))
    ON place USING first(level))
"""


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and cast news records directly from the archive table, and return the valid ones."""
    archive = read_table(spark, data_dir, "news_csv", spread=True)
    return news_files.select_accepted(news_files.parse_archived_records(archive))


CAST_COLUMNS_SQL = f"SELECT * FROM {sql.ACCEPTED_NEWS}"


def scan_word_counts_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the per-topic word counts and read them back as a downstream job would."""
    counts = word_counts.sorted_word_counts_by_key(
        inputs.load_news_texts(spark, data_dir), "topic"
    )
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "scan_word_counts_csv")
    )
    published_path = target.publish(
        lambda path: layouts.write_counts_by_topic(counts, path)
    )
    return layouts.read_counts_by_topic(spark, published_path)


SCAN_WORD_COUNTS_CSV_SQL = f"SELECT topic, word, count(*) AS count, field FROM {sql.word_occurrences()} GROUP BY ALL"


def sink_csv_indexed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the overall word counts with their position column and read them back."""
    counts = word_counts.sort_by_count(
        word_counts.count_words(inputs.load_news_texts(spark, data_dir))
    )
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "sink_csv_indexed")
    )
    published_path = target.publish(
        lambda path: layouts.write_total_counts(counts, path)
    )
    return layouts.read_total_counts(spark, published_path)


SINK_CSV_INDEXED_SQL = (
    f"SELECT position, word, count, field FROM ({WORD_COUNT_TOTAL_SQL})"
)


def sink_csv_headerless(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the early popularity means per platform and horizon and read them back."""
    means = series.early_means(read_table(spark, data_dir, "feedback"))
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "sink_csv_headerless")
    )
    return layouts.read_means(
        spark, target.publish(lambda path: layouts.write_means(means, path))
    )


SINK_CSV_HEADERLESS_SQL = f"""
SELECT topic, id_link, unnest([hour_mean, day_mean]) AS mean, platform,
    unnest(['hour', 'day']) AS horizon
FROM ({EARLY_POPULARITY_MEANS_SQL})
"""


def _load_news_and_vocabularies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    news = inputs.load_news_texts(spark, data_dir)
    return news, cooccurrence.vocabulary(word_counts.count_words(news, ["topic"]))


def sink_matrix_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the co-occurrence matrices and read back their labeled rows."""
    cells = cooccurrence.cooccurrence_matrix(
        *_load_news_and_vocabularies(spark, data_dir)
    )
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "sink_matrix_csv")
    )
    return read_matrix_rows(
        spark, target.publish(lambda path: write_matrices(cells, path))
    )


SINK_MATRIX_CSV_SQL = f"""
SELECT field, topic, word1 AS word, list(count ORDER BY rank2) AS counts
FROM ({COOCCURRENCE_MATRICES_SQL}) GROUP BY ALL
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each item's topic and the calendar fields of its publication time."""
    return selection.project_columns(
        read_table(spark, data_dir, "news"),
        ["id_link", "topic"],
        day=publish_day(),
        hour=publish_hour(),
        weekday=publish_weekday(),
        weekday_name=weekday_name(publish_weekday()),
    )


PROJECT_COLUMNS_SQL = """
SELECT id_link, topic, publish_date::DATE AS day, hour(publish_date)::INT AS hour,
    isodow(publish_date)::INT AS weekday, dayname(publish_date) AS weekday_name
FROM news
"""


def filter_text_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with a non-null headline."""
    return selection.filter_text_not_null(
        read_table(spark, data_dir, "news"), "headline"
    )


FILTER_TEXT_NOT_NULL_SQL = "SELECT * FROM news WHERE headline IS NOT NULL"


def filter_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items in the topic used to build the feature table."""
    return selection.filter_topic(
        read_table(spark, data_dir, "news"), bag_of_words.FEATURE_TOPIC
    )


FILTER_TOPIC_SQL = "SELECT * FROM news WHERE topic = 'economy'"


def filter_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items published within the study period."""
    return selection.filter_day_range(read_table(spark, data_dir, "news"))


FILTER_DAY_RANGE_SQL = f"SELECT * FROM news WHERE {sql.IN_STUDY_PERIOD}"


def filter_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log popularity values within the box plot range."""
    positive_df = selection.filter_positive_popularity(
        read_table(spark, data_dir, "news")
    )
    log_df = positive_df.select(
        "id_link", "platform", log_popularity().alias("log_popularity")
    )
    return selection.filter_value_range(log_df, "log_popularity", *LOG_LIMITS)


FILTER_VALUE_RANGE_SQL = f"""
SELECT id_link, platform, ln(popularity) AS log_popularity FROM {sql.NEWS_BY_PLATFORM}
WHERE popularity BETWEEN 1 AND 22026
"""


def replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the -1 (not observed) sentinel with 0 in the feedback table."""
    return series.replace_sentinels(read_table(spark, data_dir, "feedback"))


REPLACE_SENTINEL_SQL = f"""
SELECT id_link, platform, topic,
    {", ".join(f"CASE {name} WHEN -1 THEN 0 ELSE {name} END AS {name}" for name in SLICE_COLUMNS)}
FROM feedback
"""


def union_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the early popularity means of all topics from the feedback table and the raw files."""
    sources = read_table(spark, data_dir, "feedback"), inputs.load_archived_series(
        spark, data_dir
    )
    columns = [*series.ROW_KEY, "hour_mean", "day_mean"]
    return selection.union_all(series.early_means(df).select(columns) for df in sources)


UNION_TOPICS_SQL = f"""
SELECT id_link, platform, topic, hour_mean, day_mean
FROM (({EARLY_POPULARITY_MEANS_SQL}) UNION ALL BY NAME ({EARLY_POPULARITY_FROM_FILES_SQL}))
"""


def distinct_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct topics that have a vocabulary, and therefore co-occurrence matrices."""
    return cooccurrence.distinct_topics(read_table(spark, data_dir, "news"))


DISTINCT_TOPICS_SQL = (
    f"SELECT DISTINCT topic FROM {sql.word_occurrences()} WHERE topic IS NOT NULL"
)


def semi_join_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the tokens of each title and headline to the topic's top 100 words."""
    news, vocabularies = _load_news_and_vocabularies(spark, data_dir)
    tokenized = selection.unpivot_text_fields(news).select(
        "id_link", "field", "topic", words("text").alias("tokens")
    )
    return cooccurrence.semi_join_vocabulary(tokenized, vocabularies)


SEMI_JOIN_VOCABULARY_SQL = f"""
SELECT id_link, field, topic, list_sort(list_intersect({sql.words("text")}, known)) AS tokens
FROM {sql.texts()}
JOIN (SELECT field, topic, list(word) AS known FROM {sql.top_words()} GROUP BY ALL) USING (field, topic)
"""


def document_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that contribute to each co-occurrence matrix cell, with ``word1 < word2``."""
    return cooccurrence.document_word_pairs(
        *_load_news_and_vocabularies(spark, data_dir)
    )


DOCUMENT_WORD_PAIRS_SQL = f"""
WITH held AS (
    SELECT DISTINCT id_link, field, topic, word
    FROM (SELECT *, unnest(string_split(lower({sql.clean_text("text")}), ' ')) AS word FROM {sql.texts()})
    SEMI JOIN {sql.top_words()} USING (field, topic, word))
SELECT id_link, field, topic, a.word AS word1, b.word AS word2
FROM held a JOIN held b USING (id_link, field, topic) WHERE a.word < b.word
"""


def cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence matrices as a symmetric edge list of pairs with nonzero counts."""
    counts = cooccurrence.cooccurrence_counts(
        *_load_news_and_vocabularies(spark, data_dir)
    )
    return symmetrize_edges(counts, "word1", "word2").select(counts.columns)


COOCCURRENCE_COUNTS_SQL = f"""
SELECT field, topic, word1, word2, count FROM ({COOCCURRENCE_MATRICES_SQL}) WHERE count > 0
"""


def normalization_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline after every normalization step, to debug which step removed a word."""
    texts = inputs.load_news_texts(spark, data_dir).select("id_link", "headline")
    input_col = "headline"
    for name, step in normalization.steps(
        inputs.load_feature_stop_words(spark, data_dir)
    ).items():
        texts = texts.withColumn(name, step(col(input_col)))
        input_col = name
    return texts.drop("headline")


NORMALIZATION_STEPS_SQL = f"""
SELECT id_link,
    {", ".join(f"{text} AS {name}" for name, text in sql.normalization_steps("headline").items())}
FROM news
"""


def prune_sparse_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document-term matrix for all topics, dropping terms that are rare in an item's topic."""
    return bag_of_words.prune_sparse_terms(inputs.load_headline_bags(spark, data_dir))


PRUNE_SPARSE_TERMS_SQL = f"""
SELECT * FROM {sql.TERM_COUNTS} cells SEMI JOIN ({PRUNE_SPARSE_TERMS_BY_TOPIC_SQL}) kept
    ON kept.topic IS NOT DISTINCT FROM cells.topic AND kept.term = cells.term
"""


def drop_empty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with at least one term left after pruning, with their total term frequency."""
    return bag_of_words.drop_empty_documents(prune_sparse_terms(spark, data_dir))


DROP_EMPTY_DOCUMENTS_SQL = f"""
SELECT id_link, sum(tf)::BIGINT AS total FROM ({PRUNE_SPARSE_TERMS_SQL}) GROUP BY id_link
"""


def join_doc_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the pruned term counts of all topics with each item's publication time and sentiment scores."""
    news = read_table(spark, data_dir, "news")
    return bag_of_words.join_doc_metadata(prune_sparse_terms(spark, data_dir), news)


JOIN_DOC_METADATA_SQL = f"""
SELECT cells.*, publish_date, sentiment_title, sentiment_headline
FROM ({PRUNE_SPARSE_TERMS_SQL}) cells JOIN news USING (id_link)
"""


def document_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table as one dense, zero-filled vector per item, with terms in sorted order."""
    return (
        inputs.load_feature_table(spark, data_dir)
        .vectors()
        .select("id_link", "seq", "counts")
    )


DOCUMENT_TERM_MATRIX_SQL = f"""
WITH cells AS MATERIALIZED ({BAG_OF_WORDS_FEATURES_SQL}),
bags AS (
    SELECT id_link, seq, map(list(term), list(tf)) AS bag,
        (SELECT list(DISTINCT term ORDER BY term) FROM cells) AS terms
    FROM cells GROUP BY id_link, seq)
SELECT id_link, seq, [coalesce(bag[name], 0) FOR name IN terms] AS counts FROM bags
"""
