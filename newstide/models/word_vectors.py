"""Count-based word vectors: positive pointwise mutual information (PPMI) reduced by SVD (Levy and Goldberg, 2014).

Each word is represented by the context words it co-occurs with. Before the SVD, signed feature hashing maps
contexts to a fixed number of buckets, approximately preserving inner products (Weinberger et al., 2009). Every
other step is an aggregation or a join, and the vectors stay in a DataFrame, so the vocabulary can be of any size.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    ln,
    pandas_udf,
    pmod,
    posexplode_outer,
    sequence,
    signum,
    sort_array,
    struct,
    xxhash64,
)

from newstide.functions.text import words
from newstide.models.latent import compute_truncated_svd
from newstide.operators.joins import join_summary
from newstide.operators.ordering import top_rows
from newstide.operators.selection import unpivot_text_fields
from newstide.session import checkpoint, materialize

QUERIES_PER_TASK = 1_000
WORDS_PER_TASK = 10_000
_CONTEXT_HASH_BUCKETS = 1_024


def train_word_vectors(
    news: DataFrame, dimensions: int = 64, window_size: int = 2
) -> DataFrame:
    """Train a unit ``vector`` per word from titles and headlines, with ``window_size`` context words per side."""
    pmi_vectors = checkpoint(
        _build_pmi_vectors(checkpoint(_count_context_pairs(news, window_size)))
    )
    svd = compute_truncated_svd(pmi_vectors, _CONTEXT_HASH_BUCKETS, dimensions)
    return _project(pmi_vectors, svd.vectors / np.sqrt(svd.values))


def _count_context_pairs(news: DataFrame, window_size: int) -> DataFrame:
    """Count co-occurrences (``n``) of each word and ``context`` word. The context is null for one-word texts."""
    texts = unpivot_text_fields(news).select(words("text").alias("words"))
    tokens = texts.select("words", posexplode_outer("words").alias("place", "word"))
    left_context_sql = f"slice(words, greatest(place - {window_size}, 0) + 1, least(place, {window_size}))"
    context = expr(
        f"explode_outer(concat({left_context_sql}, slice(words, place + 2, {window_size}))) AS context"
    )
    pairs = tokens.where(col("word").isNotNull()).select("word", context)
    return pairs.groupBy("word", "context").agg(count("*").alias("n"))


def _build_pmi_vectors(pair_counts: DataFrame) -> DataFrame:
    """Return each word's sparse ``entries``: the signed sum of its positive PMI values per context hash bucket."""
    (total_count,) = pair_counts.agg(F.sum("n")).first()
    stats = pair_counts
    for key in ("word", "context"):
        stats = join_summary(
            stats, pair_counts.groupBy(key).agg(F.sum("n").alias(f"of_{key}")), [key]
        )
    lift = col("n") / col("of_word") * total_count / col("of_context")
    bucket = pmod(F.hash("context"), lit(_CONTEXT_HASH_BUCKETS))
    sign = signum(xxhash64("context"))
    return (
        stats.where(lift > 1)
        .groupBy("word", bucket.alias("at"))
        .agg(F.sum(sign * ln(lift)).alias("value"))
        .groupBy("word")
        .agg(sort_array(collect_list(struct("at", "value"))).alias("entries"))
    )


def _project(rows: DataFrame, components: np.ndarray) -> DataFrame:
    @pandas_udf("array<double>")
    def project(indices: pd.Series, values: pd.Series) -> pd.Series:
        dense = np.zeros((len(indices), len(components)))
        row_indices = np.repeat(np.arange(len(indices)), indices.str.len())
        dense[row_indices, np.concatenate(indices.array)] = np.concatenate(values.array)
        vectors = dense @ components
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return pd.Series(list(vectors / np.where(norms > 0, norms, 1)))

    return rows.select("word", project("entries.at", "entries.value").alias("vector"))


def find_nearest_words(
    vectors: DataFrame, query_words: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``word`` in ``query_words``, excluding the word itself.

    The search is exact. Each task compares one block of query words with one shard of the
    vocabulary and emits only its local top matches.
    """

    def search_shard(block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if block.empty or shard.empty:
            return pd.DataFrame()
        scores = np.stack(block["vector"]) @ np.stack(shard["vector"]).T
        top_indices = np.argpartition(-scores, min(k, len(shard) - 1), axis=1)[
            :, : k + 1
        ]
        return pd.DataFrame(
            {
                "word": np.repeat(block["word"].to_numpy(), top_indices.shape[1]),
                "neighbour": shard["word"].to_numpy()[top_indices.ravel()],
                "similarity": np.take_along_axis(scores, top_indices, 1).ravel(),
            }
        )

    queries = materialize(vectors.join(query_words, "word", "left_semi"))
    bucket_counts = {
        "block": math.ceil((queries.count() or 1) / QUERIES_PER_TASK),
        "shard": math.ceil((vectors.count() or 1) / WORDS_PER_TASK),
    }

    def bucket_and_replicate(
        rows: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucketed = rows.withColumn(
            bucket_col, pmod(F.hash("word"), lit(bucket_counts[bucket_col]))
        )
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(bucket_counts[replica_col] - 1)))
        )

    blocks = bucket_and_replicate(queries, "block", "shard")
    shards = bucket_and_replicate(vectors, "shard", "block")
    cogrouped = blocks.groupBy(*bucket_counts).cogroup(shards.groupBy(*bucket_counts))
    candidates = cogrouped.applyInPandas(
        search_shard, "word string, neighbour string, similarity double"
    )
    return top_rows(
        candidates.where("word != neighbour"),
        ["word"],
        [desc("similarity"), "neighbour"],
        k,
    )
