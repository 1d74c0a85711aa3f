"""Queries on word co-occurrence and co-occurrence graphs."""

from pyspark.sql import DataFrame, SparkSession

from newstide.graph.communities import detect_communities
from newstide.graph.components import find_connected_components
from newstide.graph.pagerank import pagerank
from newstide.graph.word_graph import build_strong_title_edges, build_title_edges
from newstide.jobs import layouts
from newstide.operators import cooccurrence, word_sets
from newstide.operators.word_counts import sorted_word_counts_by_key
from newstide.plans import sql_terms as sql
from newstide.plans.inputs import load_news_texts
from newstide.session import checkpoint, create_scratch_dir
from newstide.sources.csv_files import write_matrices
from newstide.sources.stored import VersionedOutput
from newstide.sources.tables import read_stop_words


def cooccurrence_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save per-topic word counts, then publish co-occurrence matrices for their top 100 words."""
    news = load_news_texts(spark, data_dir)
    output = output or create_scratch_dir(spark, "cooccurrence_matrices")
    counts = sorted_word_counts_by_key(news, "topic")
    counts_path = VersionedOutput(spark, f"{output}/word_counts").publish(
        lambda path: layouts.write_counts_by_topic(counts, path)
    )
    vocabularies = cooccurrence.vocabulary(
        layouts.read_counts_by_topic(spark, counts_path)
    )
    matrix_entries = checkpoint(cooccurrence.cooccurrence_matrix(news, vocabularies))
    VersionedOutput(spark, f"{output}/matrices").publish(
        lambda path: write_matrices(matrix_entries, path)
    )
    return matrix_entries


COOCCURRENCE_MATRICES_SQL = f"""
WITH top AS (SELECT field, topic, word, rank FROM {sql.top_words()}),
held AS (
    SELECT * FROM (
        SELECT id_link, field, topic,
            unnest(list_distinct(string_split(lower({sql.clean_text("text")}), ' '))) AS word
        FROM {sql.texts()})
    SEMI JOIN top USING (field, topic, word)),
met AS (
    SELECT field, topic, a.word AS word1, b.word AS word2, count(*) AS count
    FROM held a JOIN held b USING (id_link, field, topic) WHERE a.word <> b.word GROUP BY ALL),
grid AS (
    SELECT field, topic, a.rank AS rank1, a.word AS word1, b.rank AS rank2, b.word AS word2
    FROM top a JOIN top b USING (field, topic))
SELECT grid.*, coalesce(count, 0) AS count FROM grid LEFT JOIN met USING (field, topic, word1, word2)
"""


def vocabulary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of each topic's top title words with expected counts under independence."""
    return cooccurrence.expected_pair_counts(load_news_texts(spark, data_dir))


VOCABULARY_PAIRS_SQL = f"""
WITH top AS (SELECT * FROM {sql.top_words()} WHERE field = 'title')
SELECT topic, a.rank AS rank1, a.word AS word1, b.rank AS rank2, b.word AS word2,
    a.n_items * b.n_items / topic_items AS expected
FROM top a JOIN top b USING (topic)
JOIN (SELECT topic, count(*) AS topic_items FROM news GROUP BY topic) USING (topic)
WHERE a.rank < b.rank
"""


def _pairs_sql(title_words: str) -> str:
    """Build a subquery of title word pairs per topic, with ``n_both`` and each word's title count."""
    return f"""(
    WITH held AS (
        SELECT id_link, topic, word, count(*) OVER (PARTITION BY topic, word) AS n FROM {title_words})
    SELECT a.topic, a.word AS word1, b.word AS word2, count(*) AS n_both, a.n AS n1, b.n AS n2
    FROM held a JOIN held b ON a.id_link = b.id_link AND a.word < b.word GROUP BY ALL)"""


def word_pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of title word pairs over the full vocabulary."""
    return word_sets.pair_association(
        word_sets.build_baskets(load_news_texts(spark, data_dir))
    )


WORD_PAIR_ASSOCIATION_SQL = f"""
SELECT pairs.*, n_both * topic_items / (n1 * n2) AS lift
FROM {_pairs_sql(sql.TITLE_WORDS)} pairs
JOIN (SELECT topic, count(*) AS topic_items FROM news GROUP BY topic) sizes
    ON pairs.topic IS NOT DISTINCT FROM sizes.topic
WHERE n_both >= 3
"""


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four title words per topic, excluding stop words."""
    baskets = word_sets.build_baskets(
        load_news_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )
    return word_sets.mine_frequent_itemsets(baskets)


FREQUENT_WORD_SETS_SQL = f"""
WITH RECURSIVE held AS (
    SELECT id_link, topic, topic_items, word FROM {sql.CONTENT_WORDS}
    JOIN (SELECT id_link, count(*) OVER (PARTITION BY topic) AS topic_items FROM news) USING (id_link)
    QUALIFY count(*) OVER (PARTITION BY topic, word) >= greatest(3, topic_items / 200)),
subsets AS (
    SELECT *, word AS words, 1 AS size FROM held
    UNION ALL
    SELECT held.*, words || ' ' || held.word, size + 1
    FROM subsets JOIN held ON held.id_link = subsets.id_link AND held.word > subsets.word
    WHERE size < 4)
SELECT topic, words, size, count(*) AS support FROM subsets WHERE size > 1
GROUP BY topic, topic_items, words, size HAVING support >= 3 AND 200 * support >= topic_items
"""


def word_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's graph edges: word pairs that co-occur in at least two titles."""
    return build_title_edges(
        load_news_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )


WORD_GRAPH_EDGES_SQL = f"""
SELECT topic, word1, word2, n_both AS weight FROM {_pairs_sql(sql.CONTENT_WORDS)}
WHERE topic IS NOT NULL AND n_both >= 2
"""


def word_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each title word in its topic's co-occurrence graph."""
    return pagerank(word_graph_edges(spark, data_dir))


def word_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of title words, which suggest each topic's ongoing news stories."""
    return detect_communities(word_graph_edges(spark, data_dir))


def word_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of title words linked by strong co-occurrence edges."""
    return find_connected_components(
        build_strong_title_edges(
            load_news_texts(spark, data_dir), read_stop_words(spark, data_dir)
        )
    )


WORD_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT topic, unnest([word1, word2]) AS word, unnest([word2, word1]) AS other
    FROM {_pairs_sql(sql.CONTENT_WORDS)}
    WHERE topic IS NOT NULL AND n_both >= 2 AND 10 * n_both >= n1 + n2 - n_both),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.topic, reached.word, links.other
    FROM reached JOIN links ON links.topic = reached.topic AND links.word = reached.other)
SELECT topic, word, min(other) AS component, count(*) AS size FROM reached GROUP BY ALL
"""
