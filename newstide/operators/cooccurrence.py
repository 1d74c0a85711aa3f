"""Co-occurrence of each topic's most frequent words.

A vocabulary is a table (field, topic, word, rank) with at most ``k`` rows per field and topic.
Texts are filtered to vocabulary words before pairing, so an item yields fewer than ``k * k / 2``
pairs regardless of its length. The same bound applies to each task's output per field and topic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from newstide.functions.arrays import after
from newstide.functions.text import clean_text, tokenize, words
from newstide.operators.joins import join_summary
from newstide.operators.selection import unpivot_text_fields, filter_topic_not_null
from newstide.operators.word_counts import (
    TOP_WORDS,
    count_words,
    count_words_and_items,
    top_words,
)
from newstide.schemas import TEXT_FIELDS
from newstide.session import checkpoint

GROUP = ["field", "topic"]


def vocabulary(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Select and checkpoint the top ``k`` words per field and non-null topic from per-topic counts."""
    return checkpoint(top_words(filter_topic_not_null(counts), k))


def title_vocabulary(news: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    return vocabulary(count_words(news, ["topic"], ["title"]), k)


def distinct_topics(news: DataFrame) -> DataFrame:
    """Return the non-null topics with at least one word, which are those that get a vocabulary and a matrix."""
    has_word = size(words(concat_ws(" ", *TEXT_FIELDS))) > 0
    return filter_topic_not_null(news).filter(has_word).select("topic").distinct()


def collect_vocabulary_arrays(vocabularies: DataFrame) -> DataFrame:
    """Collect each vocabulary into one row, with its words in the sorted array ``known``."""
    return vocabularies.groupBy(*GROUP).agg(
        sort_array(collect_list("word")).alias("known")
    )


def semi_join_vocabulary(items: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Filter each item's ``tokens`` to the words in its vocabulary, sorted and deduplicated."""
    joined = join_summary(items, collect_vocabulary_arrays(vocabularies), GROUP)
    return joined.withColumn("tokens", array_intersect("known", "tokens")).drop("known")


def explode_word_pairs(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each item's sorted, distinct ``tokens`` into pairs with ``word1 < word2``."""
    # An outer explode stops the optimizer from recomputing the tokens for an inferred non-empty filter.
    first_words = items.select(
        *columns, "tokens", posexplode_outer("tokens").alias("at", "word1")
    )
    return first_words.select(
        *columns, "word1", explode(after("tokens", "at")).alias("word2")
    )


def document_word_pairs(
    news: DataFrame, vocabularies: DataFrame, separator: str = " "
) -> DataFrame:
    """Return one row per pair of vocabulary words and title or headline that contains both."""
    tokens = tokenize(clean_text("text"), separator)
    items = unpivot_text_fields(news).select("id_link", *GROUP, tokens.alias("tokens"))
    return explode_word_pairs(
        semi_join_vocabulary(items, vocabularies), ["id_link", *GROUP]
    )


def cooccurrence_counts(
    news: DataFrame, vocabularies: DataFrame, separator: str = " "
) -> DataFrame:
    """Count the items containing each co-occurring word pair, with ``word1 < word2``."""
    pairs = document_word_pairs(news, vocabularies, separator)
    return pairs.groupBy(*GROUP, "word1", "word2").count()


def vocabulary_grid(
    vocabularies: DataFrame, columns: Sequence[str] = ("rank", "word")
) -> DataFrame:
    """Build each vocabulary's ``k`` by ``k`` cross product, with ``columns`` suffixed 1 and 2 for the axes."""
    axes = vocabularies.groupBy(*GROUP).agg(
        collect_list(struct(*columns)).alias("axis")
    )
    grid_rows = axes.select(
        "*", inline("axis").alias(*(f"{name}1" for name in columns))
    )
    return grid_rows.select(
        "*", inline("axis").alias(*(f"{name}2" for name in columns))
    ).drop("axis")


def cooccurrence_matrix(
    news: DataFrame, vocabularies: DataFrame, separator: str = " "
) -> DataFrame:
    """Build the dense symmetric matrices, with 0 on the diagonal and for words that never co-occur."""
    counts = cooccurrence_counts(news, vocabularies, separator)
    counts = counts.withColumnsRenamed({"word1": "lesser", "word2": "greater"})
    grid = vocabulary_grid(vocabularies).withColumns(
        {"lesser": least("word1", "word2"), "greater": greatest("word1", "word2")}
    )
    return grid.join(counts, [*GROUP, "lesser", "greater"], "left").select(
        *GROUP,
        "rank1",
        "word1",
        "rank2",
        "word2",
        coalesce("count", lit(0)).alias("count"),
    )


def expected_pair_counts(
    news: DataFrame, field: str = "title", k: int = TOP_WORDS
) -> DataFrame:
    """Compute the ``expected`` item count for each pair of a topic's top words, assuming independence."""
    news = filter_topic_not_null(news)
    top_word_counts = top_words(count_words_and_items(news, ["topic"], [field]), k)
    pairs = vocabulary_grid(top_word_counts, ["rank", "word", "n_items"]).filter(
        "rank1 < rank2"
    )
    expected = col("n_items1").cast("double") * col("n_items2") / col("count")
    return pairs.join(news.groupBy("topic").count(), "topic").select(
        "topic", "rank1", "word1", "rank2", "word2", expected.alias("expected")
    )
