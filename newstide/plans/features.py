"""Queries that build bag-of-words features from headlines."""

from pyspark.sql import DataFrame, SparkSession

from newstide.functions.normalization import normalize
from newstide.operators import bag_of_words
from newstide.plans import sql_terms as sql
from newstide.plans.inputs import (
    load_feature_stop_words,
    load_feature_table,
    load_headline_bags,
    load_news_texts,
)
from newstide.session import create_scratch_dir
from newstide.sources.stored import VersionedOutput
from newstide.sources.tables import read_table


def normalize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase headlines and remove handles, links, tags, stop words, punctuation and digits."""
    normalized = normalize("headline", load_feature_stop_words(spark, data_dir))
    return load_news_texts(spark, data_dir).select(
        "id_link", normalized.alias("normalized")
    )


NORMALIZE_CORPUS_SQL = (
    f"SELECT id_link, {sql.NORMALIZED_HEADLINE} AS normalized FROM news"
)


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse document-term matrix of all headlines, before pruning."""
    return bag_of_words.document_term_counts(load_headline_bags(spark, data_dir))


DOCUMENT_TERM_COUNTS_SQL = f"""
SELECT id_link, term, tf, sum(tf) OVER (PARTITION BY id_link)::BIGINT AS doc_total
FROM {sql.TERM_COUNTS}
"""


def prune_sparse_terms_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's feature vocabulary: headline terms with document frequency above 1%."""
    return bag_of_words.frequent_terms(load_headline_bags(spark, data_dir))


PRUNE_SPARSE_TERMS_BY_TOPIC_SQL = f"""
SELECT topic, term, count(*) AS doc_freq, sum(tf)::BIGINT AS occurrences, n_docs
FROM {sql.TERM_COUNTS}
JOIN (SELECT id_link, count(*) OVER (PARTITION BY topic) AS n_docs FROM news) USING (id_link)
GROUP BY topic, term, n_docs HAVING 100 * doc_freq > n_docs
"""


def chronological_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the items within each topic in publication order."""
    items = read_table(spark, data_dir, "news").select(
        "id_link", "topic", "publish_date"
    )
    return bag_of_words.chronological_index(items)


CHRONOLOGICAL_INDEX_SQL = """
SELECT id_link, topic, publish_date,
    row_number() OVER (PARTITION BY topic ORDER BY publish_date NULLS LAST, id_link) AS seq
FROM news
"""


def bag_of_words_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the wide feature table for economy headlines and return its non-zero entries."""
    feature_table = load_feature_table(spark, data_dir)
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "bag_of_words_features")
    )
    target.publish(feature_table.wide().write.parquet)
    return feature_table.cells()


BAG_OF_WORDS_FEATURES_SQL = f"""
WITH items AS (
    SELECT *, row_number() OVER (ORDER BY publish_date NULLS LAST, id_link) AS seq,
        count(*) OVER () AS n_docs
    FROM news WHERE topic = 'economy')
SELECT id_link, seq, term, tf, publish_date, sentiment_title, sentiment_headline
FROM items JOIN {sql.TERM_COUNTS} USING (id_link)
QUALIFY 100 * count(*) OVER (PARTITION BY term) > n_docs
"""


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms of each headline by TF-IDF weight."""
    return bag_of_words.tfidf_keywords(load_headline_bags(spark, data_dir))


TFIDF_KEYWORDS_SQL = f"""
WITH weighted AS (
    SELECT id_link, term, tf, count(*) OVER (PARTITION BY term) AS df,
        tf * ln((SELECT count(*) FROM news) / df) AS weight
    FROM {sql.TERM_COUNTS})
SELECT *, row_number() OVER (PARTITION BY id_link ORDER BY round(weight, 9) DESC, term)::INT AS rank
FROM weighted QUALIFY rank <= 5
"""
