"""Word co-occurrence in titles over the full vocabulary: pair counts, lift and frequent itemsets."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    sort_array,
)

from newstide.functions.arrays import after
from newstide.functions.text import word_set
from newstide.operators.joins import broadcast_if_small, null_safe_join, join_summary
from newstide.operators.selection import union_all
from newstide.session import checkpoint, get_shuffle_partitions

WORDS_PER_CHUNK = 48
_BASKET_COLUMNS = ("basket", "topic", "weight")


def build_baskets(
    news: DataFrame, stop_words: Collection[str] = (), field: str = "title"
) -> DataFrame:
    """Build a (topic, words) basket of sorted, distinct words per item, checkpointed for reuse."""
    return checkpoint(
        news.select("topic", sort_array(word_set(field, stop_words)).alias("words"))
    )


def _count_items_by_topic(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("topic").agg(count("*").alias("topic_items"))


def _deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("topic", "words").agg(count("*").alias("weight"))


def _chunk_long_baskets(
    long_baskets: DataFrame, frequent_words: DataFrame
) -> DataFrame:
    """Split long baskets into chunks that each pair their first ``WORDS_PER_CHUNK`` words with all later ones.

    Pair generation is quadratic in basket size, so duplicate baskets are collapsed into one weighted row,
    infrequent words are pruned first, and the chunks of each basket are spread across partitions.
    """
    basket_words = _deduplicate_baskets(long_baskets).select(
        "topic",
        "weight",
        sha2(array_join(col("words").cast("array<string>"), " "), 256).alias("text"),
        explode("words").alias("word"),
    )
    pruned = (
        join_summary(basket_words, frequent_words, ["topic", "word"], "left_semi")
        .groupBy("topic", "text", "weight")
        .agg(sort_array(collect_list("word")).alias("words"))
    )
    chunk_start = explode(sequence(lit(1), F.size("words"), lit(WORDS_PER_CHUNK)))
    chunks = pruned.withColumn("start", chunk_start)
    chunks = chunks.withColumn("words", F.slice("words", col("start"), F.size("words")))
    n_partitions = get_shuffle_partitions(long_baskets.sparkSession)
    return chunks.repartition(n_partitions, "text", "start").select(
        "topic", "words", "weight"
    )


def word_support_counts(baskets: DataFrame, min_items: int) -> DataFrame:
    """Count the baskets ``n`` containing each word per topic, keeping counts of at least ``min_items``."""
    basket_words = baskets.select("topic", explode("words").alias("word"))
    support = basket_words.groupBy("topic", "word").agg(count("*").alias("n"))
    return support.filter(col("n") >= min_items)


def pair_counts(baskets: DataFrame, min_items: int) -> DataFrame:
    """Return (topic, word1, word2, n_both) for word pairs that co-occur in at least ``min_items`` baskets."""
    is_long = F.size("words") > WORDS_PER_CHUNK
    chunks = baskets.filter(~is_long).withColumn("weight", lit(1).cast("long"))
    if not baskets.filter(is_long).isEmpty():
        chunks = chunks.unionByName(
            _chunk_long_baskets(
                baskets.filter(is_long), word_support_counts(baskets, min_items)
            )
        )
    exploded = chunks.select(
        "*", posexplode(F.slice("words", 1, WORDS_PER_CHUNK)).alias("at", "word1")
    )
    pairs = exploded.select(
        "topic", "weight", "word1", explode(after("words", "at")).alias("word2")
    )
    counts = pairs.groupBy("topic", "word1", "word2").agg(
        F.sum("weight").alias("n_both")
    )
    return counts.filter(col("n_both") >= min_items)


def pair_counts_with_word_support(baskets: DataFrame, min_items: int) -> DataFrame:
    """Return ``pair_counts`` plus ``n1`` and ``n2``, the number of baskets containing each word."""
    # Checkpoint because pair generation is the most expensive step and a salted join would recompute it.
    pairs = checkpoint(pair_counts(baskets, min_items))
    support = checkpoint(word_support_counts(baskets, min_items))
    for suffix in "12":
        renamed_support = support.withColumnsRenamed(
            {"word": f"word{suffix}", "n": f"n{suffix}"}
        )
        pairs = join_summary(pairs, renamed_support, ["topic", f"word{suffix}"])
    return pairs


def pair_association(baskets: DataFrame, min_items: int = 3) -> DataFrame:
    """Return frequent pairs with their ``lift``, the ratio of observed to expected co-occurrence."""
    pairs = join_summary(
        pair_counts_with_word_support(baskets, min_items),
        _count_items_by_topic(baskets),
        ["topic"],
    )
    lift = col("n_both") / col("n1") * col("topic_items") / col("n2")
    return pairs.select(
        "topic", "word1", "word2", "n_both", "n1", "n2", lift.alias("lift")
    )


def mine_frequent_itemsets(
    baskets: DataFrame,
    max_size: int = 4,
    min_items: int = 3,
    support_divisor: int = 200,
) -> DataFrame:
    """Find sets of 2 to ``max_size`` words in at least ``min_items`` and 1/``support_divisor`` of a topic's baskets.

    Itemsets grow by one word per level, Apriori-style, for all topics at once. A candidate is a frequent
    ``prefix`` plus a later ``word`` from the same basket. Two frequent candidates with the same prefix and
    basket form a next-level candidate, so infrequent itemsets are never extended. Duplicate baskets are
    processed once.
    """
    topic_sizes = broadcast_if_small(_count_items_by_topic(baskets))
    unique_baskets = checkpoint(
        _deduplicate_baskets(baskets).withColumn(
            "basket", monotonically_increasing_id()
        )
    )
    candidates = unique_baskets.select(
        *_BASKET_COLUMNS, lit("").alias("prefix"), explode("words").alias("word")
    )
    is_frequent = f"count >= {min_items} AND count * {support_divisor} >= topic_items"
    itemset_key = ["topic", "prefix", "word"]
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        counts = candidates.groupBy(itemset_key).agg(F.sum("weight").alias("count"))
        frequent = checkpoint(
            null_safe_join(counts, topic_sizes, ["topic"]).filter(is_frequent)
        )
        itemsets_by_size.append(frequent.withColumn("size", lit(size)))
        if size < max_size:
            candidates = _generate_next_candidates(
                join_summary(candidates, frequent, itemset_key, "left_semi")
            )
    itemsets = union_all(itemsets_by_size).filter(col("size") > 1)
    return itemsets.selectExpr(
        "topic", "prefix || word AS words", "size", "count AS support"
    )


def _generate_next_candidates(frequent: DataFrame) -> DataFrame:
    suffixes = sort_array(collect_list("word")).alias("words")
    prefix_groups = (
        frequent.groupBy(*_BASKET_COLUMNS, "prefix")
        .agg(suffixes)
        .filter(F.size("words") > 1)
    )
    exploded = checkpoint(prefix_groups).select(
        "*", posexplode("words").alias("at", "first")
    )
    return exploded.withColumn("prefix", expr("prefix || first || ' '")).select(
        *_BASKET_COLUMNS, "prefix", explode(after("words", "at")).alias("word")
    )
