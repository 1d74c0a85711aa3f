"""Approximate aggregations using fixed-size, mergeable sketches, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    kll_merge_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from newstide.functions.times import publish_day
from newstide.operators.selection import filter_date_not_null
from newstide.operators.word_counts import occurrences
from newstide.schemas import SLICE_COLUMNS

PERCENTILES = (25, 50, 75, 90, 99)

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_NUM_MERGE_GROUPS = 512


def _merge_group_id() -> Column:
    return spark_partition_id() % _NUM_MERGE_GROUPS


def build_vocabulary_sketches(news: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of the words per field, topic and month.

    With the default ``lg_config_k``, a sketch uses at most 16 KiB and has a standard error of 0.8%.
    """
    month = substring_index(publish_day().cast("string"), "-", 2)
    tokens = occurrences(
        filter_date_not_null(news).withColumn("period", month), ["topic", "period"]
    )
    return tokens.groupBy("field", "topic", "period").agg(
        count("*").alias("n_tokens"),
        hll_sketch_agg(xxhash64("word"), lg_config_k).alias("sketch"),
    )


def estimate_vocabulary_size(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct word count for each monthly sketch, and across all months as period ``all``."""
    overall = sketches.groupBy("field", "topic").agg(
        lit("all").alias("period"),
        F.sum("n_tokens").alias("n_tokens"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = sketches.unionByName(overall)
    return combined.withColumn("approx_words", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def find_heavy_hitters(news: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every word with at least ``min_share`` of a field and topic's tokens, and none below half that.

    A frequent-items sketch with ``m`` counters has an error below ``3.5 / m`` of all occurrences.
    It is sized for an error of ``min_share / 5``, so a threshold of ``0.75 * min_share`` meets both guarantees.
    """
    n_counters = math.ceil(5 * 3.5 / min_share)
    n_candidates = math.ceil(2 / min_share)
    tokens = occurrences(news, ["topic"]).withColumn("group", _merge_group_id())
    partial_sketches = tokens.groupBy("field", "topic", "group").agg(
        expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch"),
        count("*").alias("n"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {n_candidates})"
    )
    merged = partial_sketches.groupBy("field", "topic").agg(
        top_k.alias("top"), F.sum("n").alias("n_tokens")
    )
    estimates = inline("top").alias("word", "approx_count")
    candidates = merged.select("field", "topic", estimates, "n_tokens")
    return candidates.filter(col("approx_count") >= 0.75 * min_share * col("n_tokens"))


def estimate_level_quantiles(
    feedback: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = 2000,
) -> DataFrame:
    """Estimate percentiles of the observed levels per platform and slice using KLL sketches.

    With the default ``sketch_size``, the normalized rank error is below 0.15% with 99% confidence.
    """
    # Build one sketch per slice column to avoid exploding each row into 144 slices.
    slice_aggregates = [
        f"named_struct('slice_no', {slice_no}, 'n', count_if({name} >= 0), "
        f"'sketch', kll_sketch_agg_bigint(if({name} >= 0, {name}, NULL), {sketch_size}))"
        for slice_no, name in enumerate(SLICE_COLUMNS, start=1)
    ]
    grouped = feedback.withColumn("group", _merge_group_id()).groupBy(
        "platform", "group"
    )
    partial_sketches = grouped.agg(
        expr(f"array({', '.join(slice_aggregates)}) AS slices")
    )
    probabilities = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch", sketch_size), probabilities
    )
    slice_quantiles = (
        partial_sketches.select("platform", inline_outer("slices"))
        .filter(col("n") > 0)
        .groupBy("platform", "slice_no")
        .agg(F.sum("n").alias("n"), estimates.alias("levels"))
    )
    levels = explode(map_from_arrays(lit(list(percentiles)), "levels"))
    exploded = slice_quantiles.select("*", levels.alias("percentile", "approx_level"))
    return exploded.select("platform", "slice_no", "percentile", "n", "approx_level")
