"""Detect benchmark passages in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A mask selects some word positions in a short span, and the hash of the selected words is a *seed*. A copied
passage with a few substituted words still shares a seed with its source. Documents are joined to the
benchmark on their seeds, and each hit is then verified word by word.

Only built-in Spark functions are used; there are no Python UDFs.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from newstide.llm.documents import KEY, select_keyed_rows, select_keyed_texts
from newstide.operators.joins import broadcast_if_small
from newstide.session import materialize

# Maximum number of rows (two longs each) in the Bloom filter, regardless of benchmark size.
SIEVE_SLOTS = 1 << 21
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeedFamily:
    """Masks that detect every ``window`` of words with up to ``substitutions`` replaced; ``#`` selects a word."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("###-####", "##--##-###", "###-#--#-##")

    def __post_init__(self) -> None:
        if not all(mask.startswith("#") and mask.endswith("#") for mask in self.masks):
            raise ValueError("a mask must begin and end with a picked word")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.picked
            for shift in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(f"the masks miss substitutions at {replaced}")

    @property
    def picked(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SpacedSeedFamily = SpacedSeedFamily()
) -> DataFrame:
    """Return every overlap between a document and a benchmark item (``item_id``, ``text``).

    Words are lowercased runs of letters and digits. An overlap is a window whose words all match, apart
    from the allowed substitutions. Each row has ``doc_id``, ``item_id``, the word positions ``start`` and
    ``end`` (exclusive) in the document, and ``n_equal``, the number of matching words in that span.

    An item too short to allow substitutions must match in full. Null texts and items shorter than every
    mask never match. Duplicate rows on either side are reported once, and null ids are preserved.
    """
    return _find_overlaps(docs, benchmark, family).drop(*KEY)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, family: SpacedSeedFamily = SpacedSeedFamily()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the overlap totals ``n_items`` and ``n_equal_words`` per input row."""
    item_totals = (
        _find_overlaps(docs, benchmark, family)
        .groupBy(*KEY, "item_id")
        .agg(F.sum("n_equal").alias("n_equal"))
    )
    doc_totals = item_totals.groupBy(*KEY).agg(
        count("*").alias("n_items"), F.sum("n_equal").alias("n_equal_words")
    )
    joined = select_keyed_texts(docs).join(broadcast_if_small(doc_totals), KEY, "left")
    report = joined.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "n_equal_words"
    )
    return report.fillna(0, ["n_items", "n_equal_words"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SpacedSeedFamily = SpacedSeedFamily()
) -> DataFrame:
    """Return the rows with no benchmark overlap, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _find_overlaps(docs, benchmark, family).select(*KEY).distinct()
    )
    return (
        select_keyed_rows(docs)
        .join(contaminated_keys, KEY, "left_anti")
        .select("row.*")
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SpacedSeedFamily
) -> DataFrame:
    texts = select_keyed_texts(docs)
    distinct_items = benchmark.select("item_id", "text").distinct()
    items = materialize(
        distinct_items.withColumn("item", monotonically_increasing_id())
    )
    item_seeds = _extract_seeds(items, ["item"], family).filter("seed IS NOT NULL")
    item_seeds = materialize(item_seeds.withColumnRenamed("at", "item_at"))

    hits = _bloom_filter_seeds(_extract_seeds(texts, KEY, family), item_seeds).join(
        item_seeds, "seed"
    )
    alignments = hits.select(*KEY, "item", expr("at - item_at AS shift")).distinct()
    shifts = alignments.groupBy(*KEY, "item").agg(collect_list("shift").alias("shifts"))
    sources = collect_list(struct("item_id", _words().alias("item_words"), "shifts"))
    candidates = broadcast_if_small(
        shifts.join(items, "item").groupBy(*KEY).agg(sources.alias("sources"))
    )
    return _verified(texts.join(candidates, KEY), family)


def _extract_seeds(
    texts: DataFrame, keys: list[str], family: SpacedSeedFamily
) -> DataFrame:
    """Return one ``seed`` per mask and word position (``at``), or null where the mask runs past the text."""
    hashed = texts.select(
        *keys, transform(_words(), lambda word: xxhash64(word)).alias("hashes")
    )
    exploded = hashed.withColumn(
        "at", expr("explode(sequence(0, greatest(size(hashes) - 1, 0)))")
    )
    seeds = [
        when(
            col("at") + offsets[-1] < size("hashes"),
            xxhash64(
                lit(mask_index),
                *(get("hashes", col("at") + offset) for offset in offsets),
            ),
        )
        for mask_index, offsets in enumerate(family.picked)
    ]
    return exploded.select(*keys, "at", explode(array(*seeds)).alias("seed"))


def _bloom_filter_seeds(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter seeds before any shuffle, using a blocked Bloom filter of the benchmark seeds."""
    slot = expr(f"shiftrightunsigned(seed, 18) % {SIEVE_SLOTS}")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
    bloom_filter = item_seeds.groupBy(slot.alias("slot")).agg(
        bit_or(bits).alias("bits")
    )
    might_contain = (slot == col("slot")) & (col("bits").bitwiseAND(bits) == bits)
    return seeds.join(broadcast(bloom_filter), might_contain, "left_semi")


def _verified(candidates: DataFrame, family: SpacedSeedFamily) -> DataFrame:
    """Align each item with the document at its candidate shifts and keep windows with enough matching words."""
    sources = candidates.select(
        *KEY, "doc_id", _words().alias("words"), "sources"
    ).select("*", inline("sources"))
    compared = sources.withColumn("shift", explode("shifts")).selectExpr(
        *KEY,
        "doc_id",
        "item_id",
        f"least({family.window - family.substitutions}, size(item_words)) AS needed",
        "filter(transform(item_words, (word, at) -> if(word = get(words, at + shift), at + shift, null)),"
        " at -> at IS NOT NULL) AS equal",
    )
    # Indices into ``equal`` (the matching word positions) at which a window with enough matches starts.
    window_starts = f"filter(sequence(0, size(equal)), i -> get(equal, i + needed - 1) - get(equal, i) < {family.window})"
    bounds = f"transform(array({window_starts}), opens -> struct(array_min(opens) AS low, array_max(opens) + needed AS high))"
    overlaps = compared.selectExpr("*", f"inline({bounds})").filter("low IS NOT NULL")
    span_exprs = [
        "equal[low] AS start",
        "equal[high - 1] + 1 AS end",
        "high - low AS n_equal",
    ]
    return overlaps.selectExpr(*KEY, "doc_id", "item_id", *span_exprs).distinct()
