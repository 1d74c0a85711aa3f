"""An n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987).

    P(word | context) = discounted count of (context, word) / total of context,   if that n-gram was seen
                      = backoff of context * P(word | shorter context),           otherwise

The backoff weight redistributes exactly the probability mass freed by discounting to words not seen after
the context, so every distribution sums to 1. Unigrams back off entirely to the unknown word.

Every n-gram in the training corpus is counted, without pruning, and keyed by a 64-bit hash. The model has
one count table per n-gram order and one weight table per context order. Each table is sharded by hash range,
and no task holds more than one shard.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, least, lit
from pyspark.sql.types import StructType

from newstide.llm.arrays import (
    flatten_lists,
    list_lengths,
    lengths_to_offsets,
    reduce_lists,
    to_list_array,
)
from newstide.llm.tasks import Columns, map_cogroups, map_groups
from newstide.llm.word_blocks import Block, WordBlocks
from newstide.llm.words import extend_hashes, split_lower_case
from newstide.llm.workspace import Workspace

TOKENS_PER_BLOCK = 1_200_000
TOKENS_PER_SHARD = 1_500_000

# Sentinel hashes for the start and end tokens; the start token sorts before every word hash.
_START, _END = np.iinfo(np.int64).min, 0
_IS_TRAINING_COLUMN = "_learns"
_SHARD_REQUEST_SCHEMA = "block long, shard long, keys array<long>"


def good_turing_discounts(count_freqs: dict[int, int], reliable: int) -> np.ndarray:
    """Return the discount factors for counts 0 to ``reliable + 1``; the last also applies to all higher counts.

    A count is left undiscounted if the counts of counts are too irregular to give a factor between 0 and 1.
    """
    n = np.array([count_freqs.get(count, 0) for count in range(reliable + 2)], float)
    counts = np.arange(1, reliable + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (reliable + 1) * n[reliable + 1] / n[1]
        factors = ((counts + 1) * n[counts + 1] / (counts * n[counts]) - correction) / (
            1 - correction
        )
    return np.concatenate(
        [[1.0], np.where((0 < factors) & (factors < 1), factors, 1.0), [1.0]]
    )


def _compute_backoff_weights(
    total: np.ndarray, freed: np.ndarray, covered: np.ndarray
) -> Columns:
    """Return each context's total and backoff weight; ``covered`` is the lower-order mass of its seen successors."""
    # If discounting frees no mass, add a pseudocount so that unseen words keep a nonzero probability.
    pseudocount = freed == 0
    return [
        total + pseudocount,
        (freed + pseudocount) / (total + pseudocount) / (1 - covered),
    ]


@dataclass(frozen=True)
class SmoothingParams:
    """The discounts of each order, and the total and backoff weight of the empty context."""

    discounts: tuple[np.ndarray, ...]
    total: int
    unknown: float

    def discount(self, counts: np.ndarray, order: int) -> np.ndarray:
        return self.discounts[order - 1].take(counts, mode="clip")


class _BlockTokens:
    """The tokens of one block and their lookup results from the model tables."""

    def __init__(self, block: Block, lookup_results: pa.Table | None = None):
        keys, ranks = np.unique(np.append(block.distinct, _END), return_inverse=True)
        self._grams = [
            (
                keys,
                ranks[
                    np.insert(
                        block.slots,
                        lengths_to_offsets(block.lengths)[1:],
                        len(block.distinct),
                    )
                ],
            )
        ]
        self._answers = lookup_results
        self.lengths = block.lengths + 1

    def keys(self, kind: str, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct ``gram`` or ``context`` hashes and each token's index into them."""
        if kind == "context":
            keys, indices = self.keys("gram", order - 1)
            indices = np.roll(indices, 1) + 1
            indices[lengths_to_offsets(self.lengths)[:-1]] = 0
            return np.append(_START, keys), indices
        if len(self._grams) < order:
            parts = self.keys("context", order), self.keys("gram", 1)
            hashes = extend_hashes(
                *(keys.view(np.uint64)[indices] for keys, indices in parts)
            )
            self._grams.append(np.unique(hashes.view(np.int64), return_inverse=True))
        return self._grams[order - 1]

    def stored(self, kind: str, order: int, *columns: str) -> list[np.ndarray]:
        """Return each token's values from one model table, or 0 where the key is missing."""
        _, indices = self.keys(kind, order)
        order_results = self._answers.select(columns).filter(
            pc.equal(self._answers["order"], order)
        )
        return [flatten_lists(column)[indices] for column in order_results.columns]

    def probability(self, order: int, smoothing: SmoothingParams) -> np.ndarray:
        """Return the probability of each token given the preceding ``order - 1`` tokens."""
        if order == 1:
            total = smoothing.total
            backoff_probs = np.full(self.lengths.sum(), smoothing.unknown)
        else:
            backoff_probs = self.probability(order - 1, smoothing)
            total, backoff = self.stored("context", order, "total", "backoff")
            np.multiply(backoff_probs, backoff, out=backoff_probs, where=total > 0)
        (counts,) = self.stored("gram", order, "count")
        return np.divide(
            counts * smoothing.discount(counts, order),
            total,
            out=backoff_probs,
            where=counts > 0,
        )


@dataclass(frozen=True)
class ModelTable:
    """The n-grams or contexts of one order. ``rows`` holds sorted ``keys`` and their value arrays per ``shard``."""

    kind: str
    order: int
    n_shards: int
    rows: DataFrame

    def answers(self, blocks: WordBlocks) -> DataFrame:
        """Look up the values for each block's distinct keys without shuffling the model table."""
        kind = self.kind
        order = self.order
        n_shards = self.n_shards
        value_schema = self.rows.drop("shard", "keys").schema

        def build_requests(block: Block) -> Columns:
            keys, _ = _BlockTokens(block).keys(kind, order)
            return block.parcels(keys, n_shards, keys)

        def look_up_keys(requests: pa.Table, shard: pa.Table) -> Columns:
            query_keys = flatten_lists(requests["keys"])
            lengths = list_lengths(requests["keys"])
            keys = flatten_lists(shard["keys"])
            indices = np.searchsorted(keys, query_keys)
            indices[np.append(keys, 0)[indices] != query_keys] = len(keys)
            values = [
                to_list_array(
                    np.append(flatten_lists(shard[name]), 0)[indices], lengths
                )
                for name in value_schema.names
            ]
            return [requests["block"], requests["shard"], *values]

        requests = blocks.ask(build_requests, _SHARD_REQUEST_SCHEMA)
        results = map_cogroups(
            requests,
            self.rows,
            ["shard"],
            look_up_keys,
            f"block long, shard long, {value_schema.toDDL()}",
        )
        return results.withColumn("order", lit(order))


@dataclass(frozen=True)
class KatzModel:
    """A fitted model and the size of its training corpus. The tables persist until the application ends."""

    tables: tuple[ModelTable, ...]
    smoothing: SmoothingParams
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score the full ``text`` of each row of ``docs``, passing through the ``carried`` columns.

        Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the log10 probability
        under an add-one unigram baseline) and ``score`` (the log10 probability under this model).
        A null text is treated as empty and has only the end token. Scores are always finite. Rows aren't
        joined by key, so ids may be null or duplicated.
        """
        with Workspace(docs.sparkSession, "scoring") as workspace:
            blocks = WordBlocks.store(
                docs,
                carried,
                split_lower_case,
                TOKENS_PER_BLOCK,
                workspace,
                hashed=True,
            )
            return _score_blocks(
                self,
                blocks,
                [workspace.store(table.answers(blocks)) for table in self.tables],
            )


def fit_katz(docs: DataFrame, order: int = 2, reliable: int = 5) -> KatzModel:
    """Fit a model on the full ``text`` of every row. Counts above ``reliable`` are not discounted.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each text.
    Null texts are treated as empty, and duplicate rows count each time. If ``docs`` is empty, every token
    is the unknown word and has probability 1.
    """
    with Workspace(docs.sparkSession, "counting") as workspace:
        return _fit_model(
            _build_token_blocks(docs, lit(True), (), workspace), order, reliable
        )[0]


def fit_and_score(
    docs: DataFrame,
    learns: Column,
    carried: Sequence[str] = ("doc_id",),
    order: int = 2,
    reliable: int = 5,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model as in ``fit_katz`` on the rows where ``learns`` is true, then score all rows with it.

    Tokenization and the n-gram shuffle run once and are shared by both steps.
    """
    with Workspace(docs.sparkSession, "counting") as workspace:
        blocks = _build_token_blocks(docs, learns, carried, workspace)
        model, lookup_results = _fit_model(blocks, order, reliable)
        return model, _score_blocks(model, blocks, lookup_results).drop(
            _IS_TRAINING_COLUMN
        )


def _build_token_blocks(
    docs: DataFrame, learns: Column, carried: Sequence[str], workspace: Workspace
) -> WordBlocks:
    flagged = docs.withColumn(_IS_TRAINING_COLUMN, learns.eqNullSafe(True))
    return WordBlocks.store(
        flagged,
        [*carried, _IS_TRAINING_COLUMN],
        split_lower_case,
        TOKENS_PER_BLOCK,
        workspace,
        hashed=True,
    )


def _learns(block: Block) -> np.ndarray:
    """Return a boolean mask of the tokens that belong to training rows."""
    return np.repeat(block.rows.field(_IS_TRAINING_COLUMN), block.lengths + 1)


def _fit_model(
    blocks: WordBlocks, order: int, reliable: int
) -> tuple[KatzModel, list[DataFrame]]:
    """Fit the model and return it along with each table's lookup results for ``blocks``."""
    if order < 1:
        raise ValueError("the order must be at least 1")
    model_workspace = Workspace(blocks.table.sparkSession, "katz-model")
    n_shards = max(1, math.ceil(blocks.total("n_words") / TOKENS_PER_SHARD))
    tables, lookup_results = [], []

    def store_table(kind: str, n: int, aggregates: DataFrame) -> DataFrame:
        stored = model_workspace.store_bucketed(aggregates, "shard", n_shards)
        tables.append(
            ModelTable(
                kind,
                n,
                n_shards,
                stored.filter("block IS NULL").select("shard", "entries.*"),
            )
        )
        lookup_results.append(
            stored.filter("block IS NOT NULL").select(
                "block", "shard", "answer.*", lit(n).alias("order")
            )
        )
        return tables[-1].rows

    count_freqs, n_tokens = _counts_of_counts(
        store_table("gram", 1, _count_ngrams(blocks, 1, n_shards)), reliable + 2
    )
    discounts = good_turing_discounts(count_freqs, reliable)
    freed = sum(
        count_freqs.get(count, 0) * count * (1 - factor)
        for count, factor in enumerate(discounts)
    )
    smoothing = SmoothingParams(
        (discounts,), *_compute_backoff_weights(n_tokens, freed, 0)
    )
    n_distinct = sum(count_freqs.values())
    for n in range(2, order + 1):
        count_freqs, _ = _counts_of_counts(
            store_table("gram", n, _count_ngrams(blocks, n, n_shards)), reliable + 2
        )
        smoothing = replace(
            smoothing,
            discounts=(
                *smoothing.discounts,
                good_turing_discounts(count_freqs, reliable),
            ),
        )
        store_table(
            "context",
            n,
            _compute_context_weights(
                blocks, _union_lookup_results(lookup_results), smoothing, n_shards
            ),
        )
    return KatzModel(tuple(tables), smoothing, n_tokens, n_distinct), lookup_results


def _score_blocks(
    model: KatzModel, blocks: WordBlocks, lookup_results: list[DataFrame]
) -> DataFrame:
    smoothing = model.smoothing
    add_one_total = model.n_tokens + model.n_distinct + 1

    def score_block(block: Block, block_results: pa.Table) -> Columns:
        tokens = _BlockTokens(block, block_results)
        score = reduce_lists(
            np.add,
            np.log10(tokens.probability(len(smoothing.discounts), smoothing)),
            tokens.lengths,
        )
        (counts,) = tokens.stored("gram", 1, "count")
        base_score = reduce_lists(
            np.add, np.log10((counts + 1) / add_one_total), tokens.lengths
        )
        return [
            tokens.lengths,
            reduce_lists(np.add, counts > 0, tokens.lengths),
            base_score,
            score,
        ]

    schema = "n_tokens long, n_known long, base_score double, score double"
    scores = blocks.per_document(
        _union_lookup_results(lookup_results), score_block, schema
    )
    return Workspace(scores.sparkSession, "scores").store(scores)


def _union_lookup_results(lookup_results: list[DataFrame]) -> DataFrame:
    """Union the lookup results of several tables, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        lookup_results,
    )


def _aggregate_by_shard(
    partial_sums: DataFrame, finalize: Callable[..., Columns], values: str
) -> DataFrame:
    """Merge the per-block partial sums by key and apply ``finalize`` to compute the table's ``values``.

    Each shard yields one row with its table ``entries`` and one row per ``block`` with its lookup result in
    ``answer``. A key whose first sum is 0 occurs only in non-training rows and is omitted from the table.
    """
    sum_columns = partial_sums.drop("block", "shard", "keys").columns
    value_names = StructType.fromDDL(values).names

    def aggregate_shard(shard: pa.Table) -> Columns:
        keys, indices = np.unique(flatten_lists(shard["keys"]), return_inverse=True)
        sums = [
            np.bincount(indices, flatten_lists(shard[name])) for name in sum_columns
        ]
        training_indices = np.flatnonzero(sums[0])
        columns = [np.where(sums[0] > 0, column, 0) for column in finalize(*sums)]
        request_lengths = list_lengths(shard["keys"])
        zero_lengths = np.zeros(len(shard), int)
        entries = [
            to_list_array(
                column[training_indices], [*zero_lengths, len(training_indices)]
            )
            for column in (keys, *columns)
        ]
        lookup_results = [
            to_list_array(column[indices], [*request_lengths, 0]) for column in columns
        ]
        return [
            [*shard["block"].to_pylist(), None],
            np.full(len(shard) + 1, shard["shard"][0].as_py()),
            pa.StructArray.from_arrays(entries, ["keys", *value_names]),
            pa.StructArray.from_arrays(lookup_results, value_names),
        ]

    schema = f"block long, shard long, entries struct<keys array<long>, {values}>, answer struct<{values}>"
    return map_groups(partial_sums, ["shard"], aggregate_shard, schema)


def _count_ngrams(blocks: WordBlocks, order: int, n_shards: int) -> DataFrame:
    def count_block(block: Block) -> Columns:
        keys, indices = _BlockTokens(block).keys("gram", order)
        return block.parcels(
            keys,
            n_shards,
            keys,
            np.bincount(indices[_learns(block)], minlength=len(keys)),
        )

    return _aggregate_by_shard(
        blocks.ask(count_block, f"{_SHARD_REQUEST_SCHEMA}, count array<int>"),
        lambda counts: [counts],
        "count array<long>",
    )


def _counts_of_counts(ngrams: DataFrame, max_count: int) -> tuple[dict[int, int], int]:
    """Return the number of n-grams per count, with counts capped at ``max_count``, and the uncapped total count."""
    counts = ngrams.select(explode("count").alias("count"))
    rows = (
        counts.groupBy(least("count", lit(max_count)))
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    return {count: n_grams for count, n_grams, _ in rows}, sum(
        total for _, _, total in rows
    )


def _compute_context_weights(
    blocks: WordBlocks,
    lookup_results: DataFrame,
    smoothing: SmoothingParams,
    n_shards: int,
) -> DataFrame:
    """Compute the ``total`` and ``backoff`` of each context for the highest order in ``smoothing``.

    Both derive from sums over the context's occurrences, which are pre-aggregated within each block. The
    successors of a frequent context therefore never have to be collected in one task.
    """
    order = len(smoothing.discounts)

    def compute_partial_sums(block: Block, block_results: pa.Table) -> Columns:
        tokens = _BlockTokens(block, block_results)
        is_training = _learns(block)
        keys, indices = tokens.keys("context", order)
        indices, counts = (
            indices[is_training],
            tokens.stored("gram", order, "count")[0][is_training],
        )
        # An n-gram occurs ``count`` times, so divide by it to include its lower-order probability exactly once.
        covered = tokens.probability(order - 1, smoothing)[is_training] / counts
        weights = [None, 1 - smoothing.discount(counts, order), covered]
        return block.parcels(
            keys,
            n_shards,
            keys,
            *(np.bincount(indices, weight, len(keys)) for weight in weights),
        )

    partial_sums = blocks.combine(
        lookup_results,
        compute_partial_sums,
        f"{_SHARD_REQUEST_SCHEMA}, total array<int>, freed array<double>, covered array<double>",
    )
    return _aggregate_by_shard(
        partial_sums,
        _compute_backoff_weights,
        "total array<long>, backoff array<double>",
    )
