"""Exact substring deduplication: remove passages repeated in a corpus, using one FM-index per shard.

Querying every shard's index with every document would be quadratic, so the data is sharded by content. A
window's *anchor* is its minimizer, the smallest hash of its word n-grams (Roberts et al., 2004), and
consecutive windows with the same anchor form a *segment*. Identical windows have the same anchor, so they
land in the same shard. Each shard indexes its segments, queries the index with them, and reports the spans
whose matching statistics reach the window length. The index compares words, not hashes.

Three optimisations keep shards small without missing a match. Segments whose anchor occurs only once can't
repeat and are filtered out. Identical segments are deduplicated before indexing. Segments with a skewed
anchor, such as one from a boilerplate line, are resharded using each full window as its own anchor.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    rtrim,
    sort_array,
    struct,
    when,
    xxhash64,
)

from newstide.llm.arrays import (
    split_bounded_segments,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    runs,
)
from newstide.llm.documents import KEY, select_keyed_rows, select_keyed_texts
from newstide.llm.fm_index import FmIndex
from newstide.llm.tasks import Columns, map_groups, map_texts
from newstide.llm.words import (
    Words,
    extend_hashes,
    ngram_hashes,
    sliding_reduce,
    split_words,
)
from newstide.llm.workspace import Workspace
from newstide.operators.joins import fits_broadcast, split_by_group_size

ANCHOR_WORDS = 8
WORDS_PER_SHARD = 800_000
WORDS_PER_ANCHOR = 200_000

_SEGMENT_KEY = ["anchor", "digest"]


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including repeats
    within one document, and all are detected on the original input. Each row keeps its columns, with ``text``
    deduplicated. Three columns are added or overwritten: ``n_words`` (before removal), ``n_removed`` and
    ``removed``, the word position spans ``[start, end)``. Whitespace between the remaining words is preserved.

    A text without repeats is returned byte for byte, and a null text stays null, with a word count of 0.
    Duplicate rows count as repeats. Ids may be null, and an empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    with Workspace(docs.sparkSession, "substrings") as workspace:
        texts = select_keyed_texts(docs).select(
            *KEY, lit(False).alias("repeated"), "text"
        )
        spans = _find_repeated_spans(
            texts, window, min(ANCHOR_WORDS, window), workspace
        )
        removals = Workspace(docs.sparkSession, "spans").store(_merge_spans(spans))
    joined = select_keyed_rows(docs).join(
        broadcast(removals) if fits_broadcast(removals) else removals, KEY, "left"
    )

    retained_slices_sql = """transform(sequence(0, size(removed)), i -> slice(
        words,
        coalesce(get(removed, i - 1).end, 0) + 1,
        coalesce(get(removed, i).start, size(words)) - coalesce(get(removed, i - 1).end, 0)))"""
    words_sql = r"regexp_extract_all(row.text, r'\S+\s*', 0)"
    cleaned_text = expr(
        f"array_join(flatten(transform(array({words_sql}), words -> {retained_slices_sql})[0]), '')"
    )
    cleaned_text = rtrim(cleaned_text, lit(" \t\n\v\f\r"))
    removed_spans = coalesce("removed", array())
    updated_row = (
        col("row")
        .withField(
            "text", when(isnull("removed"), col("row.text")).otherwise(cleaned_text)
        )
        .withField(
            "n_words", expr(r"bigint(coalesce(regexp_count(row.text, r'\S+'), 0))")
        )
        .withField(
            "n_removed",
            aggregate(
                removed_spans, expr("0L"), lambda acc, span: acc + span.end - span.start
            ),
        )
        .withField("removed", removed_spans)
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_words: int, workspace: Workspace
) -> DataFrame:
    """Return spans (KEY, start, end) covering all repeated windows in the input rows (KEY, repeated, text)."""
    segments = workspace.store(_split_into_segments(texts, window, anchor_words))
    anchor_counts = segments.groupBy("anchor").agg(
        expr("sum(n_anchors + int(repeated)) AS n_anchors")
    )
    repeated_anchors = workspace.store(
        anchor_counts.filter("n_anchors > 1").select("anchor")
    )
    candidates = workspace.store(
        segments.drop("n_anchors").join(repeated_anchors, "anchor", "left_semi")
    )

    distinct_segments = candidates.groupBy(*_SEGMENT_KEY).agg(
        expr("count(*) > 1 OR max(repeated) AS repeated"),
        F.min(struct(*KEY, "start", "length")).alias("place"),
    )
    segment_texts = workspace.store(
        _with_segment_text(texts, distinct_segments.select("*", "place.*"))
    )
    non_skewed, skewed = split_by_group_size(
        segment_texts, ["anchor"], WORDS_PER_ANCHOR, col("length")
    )
    if skewed is None or anchor_words == window:
        repeats = _find_repeats_in_shards(segment_texts, window)
    else:
        skewed_texts = skewed.select(*_SEGMENT_KEY, "repeated", "text").toDF(
            *texts.columns
        )
        repeats = _find_repeats_in_shards(non_skewed, window).union(
            _find_repeated_spans(skewed_texts, window, window, workspace)
        )
    repeats = repeats.toDF(*_SEGMENT_KEY, "first", "last")
    return candidates.join(repeats, _SEGMENT_KEY).selectExpr(
        *KEY, "start + first AS start", "start + last AS end"
    )


def _split_into_segments(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Split each text into segments that cover all its windows, each with a ``digest`` of its words."""
    ngrams_per_window = window - anchor_words + 1

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.of(split_words(batch["text"]))
        hashes = words.hashes()
        offsets = lengths_to_offsets(words.lengths)
        n_windows = np.maximum(words.lengths - window + 1, 0)
        window_starts = concat_ranges(offsets[:-1], n_windows)
        ngrams = ngram_hashes(hashes, anchor_words)
        anchors = sliding_reduce(np.minimum, ngrams, ngrams_per_window)[window_starts]
        first_window, window_counts = split_bounded_segments(
            runs(anchors)[0], n_windows, ngrams_per_window
        )
        text_indices = parent_indices(n_windows)[first_window]
        starts = window_starts[first_window]
        lengths = window_counts + window - 1
        # A segment is shorter than two windows, so its first window, last window and length fully identify it.
        window_hashes = ngram_hashes(hashes, window)
        digests = extend_hashes(
            extend_hashes(
                window_hashes[starts], window_hashes[starts + window_counts - 1]
            ),
            lengths.view(np.uint64),
        )
        # If a window starts with the anchor and the next window still contains it, that is another occurrence.
        starts_with_anchor = ngrams[window_starts] == anchors
        n_anchors = (
            1
            + reduce_lists(np.add, starts_with_anchor, window_counts)
            - starts_with_anchor[first_window + window_counts - 1]
        )
        return [
            *batch.select([*KEY, "repeated"]).take(text_indices).columns,
            anchors[first_window].view(np.int64),
            digests.view(np.int64),
            starts - offsets[text_indices],
            lengths,
            n_anchors,
        ]

    segment_schema = "anchor long, digest long, start int, length int, n_anchors int"
    return map_texts(
        texts,
        segment_batch,
        f"id_key long, text_key long, repeated boolean, {segment_schema}",
    )


def _with_segment_text(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each segment's ``text``. Each document is tokenized once, regardless of its number of segments."""
    segment_list = collect_list(
        struct(*_SEGMENT_KEY, "repeated", "start", "length")
    ).alias("wanted")
    source_docs = (
        texts.select(*KEY, "text")
        .dropDuplicates(KEY)
        .join(segments.groupBy(*KEY).agg(segment_list), KEY)
    )
    tokenized = source_docs.select(
        regexp_extract_all("text", lit(r"\S+"), 0).alias("words"), "wanted"
    )
    return tokenized.select("words", inline("wanted")).selectExpr(
        *_SEGMENT_KEY,
        "repeated",
        "length",
        "array_join(slice(words, start + 1, length), ' ') AS text",
    )


def _find_repeats_in_shards(segments: DataFrame, window: int) -> DataFrame:
    """Return each segment's maximal spans of at least ``window`` words that occur more than once in its shard."""

    def search_shard(shard: pa.Table) -> Columns:
        words = Words.of(split_words(shard["text"].combine_chunks()))
        index = FmIndex(words.slots, words.lengths, np.asarray(shard["repeated"]))
        # Every segment matches itself in the index, so a repeat requires a second occurrence.
        match_lengths = index.matching_statistics(
            words.slots, words.lengths, occurrences=2
        )
        hits = np.flatnonzero(
            (match_lengths >= window) & (match_lengths >= np.roll(match_lengths, 1))
        )
        starts = concat_ranges(0, words.lengths)[hits]
        return [
            *shard.select(_SEGMENT_KEY)
            .take(parent_indices(words.lengths)[hits])
            .columns,
            starts,
            starts + match_lengths[hits],
        ]

    n_shards = math.ceil(
        (segments.agg(F.sum("length")).first()[0] or 1) / WORDS_PER_SHARD
    )
    sharded = segments.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(n_shards))
    ).drop("length")
    return map_groups(
        sharded, ["shard"], search_shard, "anchor long, digest long, start int, end int"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return them as one sorted array per document."""
    window_spec = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.distinct().withColumn(
        "after_gap", col("start") > prev_max_end
    )
    with_run_ids = with_gap_flags.withColumn(
        "run", count_if("after_gap").over(window_spec)
    )
    merged = with_run_ids.groupBy(*KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )
