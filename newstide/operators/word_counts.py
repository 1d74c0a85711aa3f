"""Word frequencies of titles and headlines: overall, over time and per topic."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping,
    lit,
    posexplode,
    sort_array,
    split,
    when,
)

from newstide.functions.text import (
    clean_text,
    distinct_token_set,
    ngrams,
    tokenize,
    words,
)
from newstide.operators.joins import ROWS_PER_TASK
from newstide.operators.ordering import (
    add_row_numbers_from_blocks,
    sort_into_blocks,
    sort_rows,
    top_rows,
)
from newstide.operators.selection import unpivot_text_fields, filter_text_not_null
from newstide.schemas import TEXT_FIELDS
from newstide.session import compute_num_partitions

TOP_WORDS = 100
ITEMS_PER_TASK = 25_000


def word_frequency_order() -> list[Column]:
    """Return the sort order for word counts: descending count, with ties broken by word for determinism."""
    return [desc("count"), asc("word")]


def tokenize_news(news: DataFrame) -> DataFrame:
    """Clean and tokenize titles and headlines into ``words`` for counting and distinct ``pieces`` for pairing."""
    cleaned = unpivot_text_fields(news).select(
        "id_link", "field", clean_text("text").alias("cleaned")
    )
    return cleaned.withColumns(
        {
            "words": tokenize("cleaned"),
            "pieces": sort_array(distinct_token_set("cleaned")),
        }
    )


def occurrences(
    news: DataFrame, columns: Sequence[str] = (), fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return one (field, ``columns``, word) row per word occurrence. Supports streaming DataFrames."""
    texts = filter_text_not_null(unpivot_text_fields(news, fields), "text")
    return texts.select("field", *columns, explode(words("text")).alias("word"))


def count_words(
    news: DataFrame, keys: Sequence[str] = (), fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Count occurrences per field, ``keys`` and word."""
    return occurrences(news, keys, fields).groupBy("field", *keys, "word").count()


def count_words_and_items(
    news: DataFrame, keys: Sequence[str] = (), fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return ``count_words`` plus ``n_items``, the number of items containing the word."""
    return _count_tokens_and_items(
        unpivot_text_fields(news, fields), ["field", *keys], words("text"), "word"
    )


def _count_tokens_and_items(
    items: DataFrame, keys: Sequence[str], tokens: Column, name: str
) -> DataFrame:
    """Compute term frequency (``count``) and document frequency (``n_items``) per ``keys`` and token.

    Each item's distinct tokens are prepended to its full token list, so both metrics are plain sums
    that benefit from map-side aggregation, unlike a distinct count of ids.
    """
    tokenized = items.select(*keys, tokens.alias("tokens")).withColumn(
        "distinct", array_distinct("tokens")
    )
    exploded = tokenized.select(
        *keys,
        F.size("distinct").alias("n_distinct"),
        posexplode(concat("distinct", "tokens")).alias("at", name),
    )
    return exploded.groupBy(*keys, name).agg(
        count_if(col("at") >= col("n_distinct")).alias("count"),
        count_if(col("at") < col("n_distinct")).alias("n_items"),
    )


@dataclass(frozen=True)
class SortedWordCounts:
    """Word counts sorted by group, then by descending frequency."""

    keys: Sequence[str]
    blocks: DataFrame

    def in_order(self) -> DataFrame:
        """Return the sorted (field, keys, word, count) rows. Filters and writes preserve the order."""
        return self.blocks.select("field", *self.keys, "word", "count")

    def ranked(self) -> DataFrame:
        """Add each word's ``rank`` within its field and group. Requires counts sorted with ``keep=True``."""
        return add_row_numbers_from_blocks(self.blocks, ["field", *self.keys], "rank")


def sort_within_group(
    counts: DataFrame,
    keys: Sequence[str] = (),
    n_blocks: int | None = None,
    keep: bool = True,
) -> SortedWordCounts:
    """Sort word counts within each group. A large group, such as a topic, spans multiple partitions.

    Pass ``keep=False`` to skip materializing the result if it is read only once and not ranked.
    """
    sort_fn = sort_into_blocks if keep else sort_rows
    return SortedWordCounts(
        keys, sort_fn(counts, [*keys, "field", *word_frequency_order()], n_blocks)
    )


def sort_by_count(counts: DataFrame) -> DataFrame:
    """Sort overall word counts and add each word's 0-based ``position`` within its field."""
    blocks = sort_within_group(counts).blocks
    numbered = add_row_numbers_from_blocks(
        blocks, ["field"], "position", start=0, fixed_groups=True
    )
    return numbered.select("field", "position", "word", "count")


def compute_group_sizes(
    news: DataFrame, keys: Sequence[str]
) -> dict[str, tuple[int, int]]:
    """Return the total item count and largest group size for each of ``keys``, in one pass."""
    grouping_key = coalesce(
        *(when(grouping(key) == 0, lit(key)) for key in keys)
    ).alias("_key")
    group_counts = news.groupingSets([[key] for key in keys], *keys).agg(
        grouping_key, count("*").alias("count")
    )
    sizes = group_counts.groupBy("_key").agg(F.sum("count"), F.max("count")).collect()
    return dict.fromkeys(keys, (0, 0)) | {
        key: (n_items, max_group_size) for key, n_items, max_group_size in sizes
    }


def sorted_word_counts_by_key(
    news: DataFrame,
    key: str,
    fields: Sequence[str] = TEXT_FIELDS,
    keep: bool = True,
    sizes: tuple[int, int] | None = None,
) -> SortedWordCounts:
    """Compute sorted word counts for each value of ``key``, tokenizing the texts only once.

    With a high-cardinality key such as a timestamp, nearly every word occurrence produces its own row. The
    partition count therefore scales with the item count, so per-task memory doesn't grow with the table.
    Pass the key's entry from ``compute_group_sizes`` as ``sizes`` to avoid an extra scan of the items.
    """
    spark = news.sparkSession
    n_items, max_group_size = (
        sizes or news.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    )
    if (n_items or 0) <= ITEMS_PER_TASK:
        return sort_within_group(count_words(news, [key], fields), [key], keep=keep)
    n_tasks = compute_num_partitions(spark, n_items, ITEMS_PER_TASK)
    if max_group_size <= n_items / compute_num_partitions(
        spark, n_items, ROWS_PER_TASK
    ):
        # After range partitioning by the key, counting and sorting need no further shuffle.
        return sort_within_group(
            count_words(news.repartitionByRange(n_tasks, key), [key], fields),
            [key],
            keep=keep,
        )
    # The key is skewed: salt it, count per salt value, then sum the partial counts.
    salted = news.withColumn(
        "_part", expr(f"pmod(xxhash64(id_link), {n_tasks})")
    ).repartition(n_tasks, key, "_part")
    group_keys = ["field", key, "word"]
    counts = (
        count_words(salted, [key, "_part"], fields)
        .drop("_part")
        .repartition(n_tasks, *group_keys)
    )
    return sort_within_group(
        counts.groupBy(group_keys).agg(F.sum("count").alias("count")),
        [key],
        n_tasks,
        keep,
    )


def top_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the ``k`` most frequent words per field and topic, with their ``rank``."""
    return top_rows(counts, ["field", "topic"], word_frequency_order(), k)


def count_phrases(
    news: DataFrame,
    field: str = "title",
    sizes: Sequence[int] = (2, 3),
    min_items: int = 2,
) -> DataFrame:
    """Count the n-grams that appear in at least ``min_items`` of a topic's items."""
    all_phrases = concat(*(ngrams("words", size) for size in sizes))
    counts = _count_tokens_and_items(
        news.withColumn("words", words(field)), ["topic"], all_phrases, "phrase"
    )
    size = F.size(split("phrase", " ")).alias("size")
    return counts.filter(col("n_items") >= min_items).select(
        "topic", "phrase", size, "count", "n_items"
    )
