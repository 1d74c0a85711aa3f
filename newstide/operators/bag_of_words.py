"""Bag-of-words features. The document-term matrix is stored sparsely, as a ``bag`` column in each item's row.

A bag is an array of (term, tf) structs sorted by term. Counting terms and attaching an item's
metadata therefore need no shuffle, and items with duplicate IDs remain separate rows.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_position,
    asc,
    asc_nulls_last,
    col,
    count,
    exists,
    inline,
    inline_outer,
    lit,
    ln,
    spark_partition_id,
    struct,
    transform,
)

from newstide.functions import normalization
from newstide.functions.arrays import (
    sparse_to_dense,
    element_counts,
    isin_strings,
    string_array,
)
from newstide.operators.joins import join_summary
from newstide.operators.ordering import (
    add_row_numbers_from_blocks,
    add_row_numbers,
    sort_into_blocks,
    top_rows,
)
from newstide.operators.selection import filter_topic
from newstide.session import checkpoint

FEATURE_TOPIC = "economy"
METADATA_COLUMNS = ("id_link", "publish_date", "sentiment_title", "sentiment_headline")
TERM_PREFIX = "term_"
MAX_TERM_COLUMNS = 50_000

# A term is a feature if its document frequency exceeds its topic's item count divided by this value.
MIN_DOC_FREQ_DIVISOR = 100


def add_bag_of_words(
    news: DataFrame,
    stop_words: Iterable[str],
    text_col: str = "headline",
    min_length: int = normalization.MIN_TERM_LENGTH,
) -> DataFrame:
    """Add a ``bag`` column of term counts, which is empty if the text is null."""
    term_counts = element_counts(normalization.terms(text_col, stop_words, min_length))
    return news.withColumn(
        "bag", term_counts.cast("array<struct<term:string,tf:bigint>>")
    )


def total_term_count() -> Column:
    """Return the total number of term occurrences in an item's bag."""
    return aggregate("bag.tf", lit(0).cast("long"), lambda acc, tf: acc + tf)


def document_term_counts(bags: DataFrame) -> DataFrame:
    """Return the document-term matrix as (id_link, term, tf, doc_total) rows, omitting items with no terms."""
    with_totals = bags.select("id_link", "bag", total_term_count().alias("doc_total"))
    # An outer generator stops the optimizer from inferring a non-empty filter that would recompute each bag.
    doc_terms = with_totals.select("id_link", inline_outer("bag"), "doc_total")
    return doc_terms.filter(col("term").isNotNull())


def _aggregate_term_frequencies(bags: DataFrame) -> DataFrame:
    return (
        bags.select("topic", inline_outer("bag"))
        .groupBy("topic", "term")
        .agg(count("term").alias("doc_freq"), F.sum("tf").alias("occurrences"))
    )


def frequent_terms(
    bags: DataFrame, doc_freq_divisor: int = MIN_DOC_FREQ_DIVISOR
) -> DataFrame:
    """Return the terms that occur in more than 1/``doc_freq_divisor`` of a topic's items, counting empty items."""
    doc_counts = bags.groupBy("topic").agg(count("*").alias("n_docs"))
    return join_summary(
        _aggregate_term_frequencies(bags), doc_counts, ["topic"]
    ).filter(f"doc_freq * {doc_freq_divisor} > n_docs")


def prune_sparse_terms(
    bags: DataFrame, doc_freq_divisor: int = MIN_DOC_FREQ_DIVISOR
) -> DataFrame:
    """Return (id_link, topic, term, tf) rows for the terms that are frequent in the item's topic."""
    bags = checkpoint(bags.select("id_link", "topic", "bag"))
    vocabulary = frequent_terms(bags, doc_freq_divisor).select("topic", "term")
    return join_summary(
        bags.select("id_link", "topic", inline("bag")),
        vocabulary,
        vocabulary.columns,
        "left_semi",
    )


def drop_empty_documents(doc_terms: DataFrame) -> DataFrame:
    """Return the items that appear in ``doc_terms``, each with its ``total`` term count."""
    return doc_terms.groupBy("id_link").agg(F.sum("tf").alias("total"))


def join_doc_metadata(features: DataFrame, news: DataFrame) -> DataFrame:
    """Join the publication time and both sentiment scores to feature rows on ``id_link``."""
    return features.join(news.select(*METADATA_COLUMNS), "id_link")


def _publication_order() -> list[Column]:
    return [asc_nulls_last("publish_date"), asc("id_link")]


def chronological_index(news: DataFrame) -> DataFrame:
    """Add ``seq``, a 1-based row number per topic in publication order, with undated items last."""
    return add_row_numbers(news, ["topic"], _publication_order(), "seq")


@dataclass(frozen=True)
class FeatureTable:
    """One topic's sorted feature ``terms``, and its ``items`` in ``seq`` order with metadata and bag.

    Every output format omits items that contain none of the terms, and none requires a shuffle.
    """

    terms: list[str]
    items: DataFrame

    def cells(self) -> DataFrame:
        """Return the table in long format, with one row per item and feature term it contains."""
        exploded = self.items.select(
            "id_link", "seq", inline("bag"), *METADATA_COLUMNS[1:]
        )
        return exploded.filter(isin_strings("term", self.terms))

    def sparse_rows(self) -> DataFrame:
        """Return one row per item with sparse ``entries`` of index into ``terms`` (``at``) and count (``value``)."""
        terms = string_array(self.terms)

        def to_sparse_entry(term_count: Column) -> Column:
            index = array_position(terms, term_count["term"]).cast("int") - 1
            return struct(index.alias("at"), term_count["tf"].alias("value"))

        entries = F.filter(
            transform("bag", to_sparse_entry), lambda entry: entry["at"] >= 0
        )
        matching_items = self.items.filter(
            exists("bag.term", lambda term: array_contains(terms, term))
        )
        return matching_items.select("seq", *METADATA_COLUMNS, entries.alias("entries"))

    def vectors(self) -> DataFrame:
        """Return one row per item with ``counts``, a dense array of term frequencies."""
        return (
            self.sparse_rows()
            .withColumn("counts", sparse_to_dense("entries", len(self.terms)))
            .drop("entries")
        )

    def wide(self) -> DataFrame:
        """Return one row per item with a zero-filled column per term."""
        if len(self.terms) > MAX_TERM_COLUMNS:
            raise ValueError(
                f"more than {MAX_TERM_COLUMNS} columns: prune harder, or use cells or vectors"
            )
        count_exprs = (f"counts[{index}]" for index in range(len(self.terms)))
        wide_df = self.vectors().selectExpr("seq", *METADATA_COLUMNS, *count_exprs)
        return wide_df.toDF("seq", *METADATA_COLUMNS, *term_column_names(self.terms))


def build_feature_table(
    news: DataFrame,
    stop_words: Iterable[str],
    topic: str = FEATURE_TOPIC,
    text_col: str = "headline",
    doc_freq_divisor: int = MIN_DOC_FREQ_DIVISOR,
) -> FeatureTable:
    """Build one topic's feature table from the terms that occur in more than 1/``doc_freq_divisor`` of its items.

    The vocabulary is smaller than ``doc_freq_divisor`` times the mean bag size, regardless of the item count.
    """
    # Break ties by input partition ID so that many duplicates of one item can span several blocks.
    partition_id = spark_partition_id().alias("origin")
    texts = filter_topic(news, topic).select(
        "topic", *METADATA_COLUMNS, text_col, partition_id
    )
    blocks = sort_into_blocks(texts, [*_publication_order(), "origin"])
    numbered = add_row_numbers_from_blocks(blocks, ["topic"], "seq", fixed_groups=True)
    items = checkpoint(
        add_bag_of_words(numbered, stop_words, text_col).drop(text_col, "origin")
    )
    vocabulary = _aggregate_term_frequencies(items).filter(
        col("doc_freq") * doc_freq_divisor > items.count()
    )
    return FeatureTable(
        sorted(row.term for row in vocabulary.select("term").collect()), items
    )


def term_column_names(terms: Iterable[str]) -> list[str]:
    """Return prefixed column names that don't collide with the metadata or each other, even ignoring case."""
    names, seen = [], set()
    for index, term in enumerate(terms):
        casefolded = term.upper().lower()
        names.append(
            f"{TERM_PREFIX}{term}_{index}"
            if casefolded in seen
            else f"{TERM_PREFIX}{term}"
        )
        seen.add(casefolded)
    return names


def tfidf_keywords(bags: DataFrame, k: int = 5) -> DataFrame:
    """Return each item's top ``k`` terms by TF-IDF, computed as ``tf * ln(item count / document frequency)``."""
    bags = checkpoint(bags.select("id_link", "bag"))
    doc_terms = bags.select("id_link", inline("bag"))
    doc_freqs = doc_terms.groupBy("term").agg(count("*").alias("df"))
    tfidf = col("tf") * ln(bags.count() / col("df"))
    weighted = join_summary(doc_terms, doc_freqs, ["term"]).withColumn("weight", tfidf)
    return top_rows(weighted, ["id_link"], [F.round("weight", 9).desc(), "term"], k)
