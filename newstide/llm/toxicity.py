"""A toxicity classifier: a sentence-level string-kernel SVM with a Nystroem approximation.

The kernel of two sentences is the sum of ``SubsequenceKernel`` over their word pairs. It is
approximated in the span of a few hundred landmark words (Williams and Seeger, 2001), so a sentence's
margin is a sum over its words, and each distinct word in a batch is evaluated once. A text's score is
the maximum over its sentences, so an insult isn't diluted by a long surrounding text.

Labels may apply to single sentences or to longer texts. All sentences of a clean text are treated as clean.
In a toxic text with several sentences, those containing a word predictive of toxicity are treated as toxic.
"""

import math
import string
from dataclasses import dataclass, replace
from random import Random
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, log

from newstide.functions.arrays import ColumnOrName
from newstide.llm.arrays import (
    split_bounded_segments,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    runs,
    to_list_array,
)
from newstide.llm.sampling import sample_by_hash
from newstide.llm.string_kernel import WORDS_PER_BATCH, SubsequenceKernel
from newstide.llm.tasks import Columns, map_texts, apply_text_udf
from newstide.llm.words import Words, split_lower_case
from newstide.llm.workspace import Workspace

WORDS_PER_SENTENCE = 16
SENTENCES_PER_TEXT = 3

_HARD_MINING_PASSES = 2
_MIN_KEYWORD_PRECISION = 0.8
_AUGMENTATION_WEIGHT = 0.2
_SENTENCES_PER_BATCH = 1000
_TOLERANCE = 1e-4
# Larger batches have a lower proportion of distinct words to evaluate.
_SCORING_BATCH_BYTES = 12 << 20


@dataclass(frozen=True)
class Sentences:
    """The deduplicated ``words`` of each sentence in a batch of texts, and the sentence count per text."""

    words: Words
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences of lowercase, letters-only words. Long sentences are split into chunks."""
        tokens = _join_spelled_out(Words.of(split_lower_case(texts)))
        ends_sentence = np.asarray(
            pc.is_in(pc.utf8_slice_codeunits(tokens.distinct, -1), pa.array(".!?")),
            bool,
        )
        starts, lengths = split_bounded_segments(
            np.flatnonzero(ends_sentence[tokens.slots]) + 1,
            tokens.lengths,
            WORDS_PER_SENTENCE,
        )
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.distinct), r"\PL+", ""
        ).dictionary_encode()
        words = Words(
            normalized.dictionary, np.asarray(normalized.indices)[tokens.slots], lengths
        )
        return cls(
            _deduplicate_words(words),
            np.diff(np.searchsorted(starts, lengths_to_offsets(tokens.lengths))),
        )


def _deduplicate_words(words: Words) -> Words:
    """Deduplicate each word list, so repeats of a harmless word that slightly resembles an insult can't add up."""
    packed_keys = np.sort(parent_indices(words.lengths) << 32 | words.slots)
    packed_keys = packed_keys[runs(packed_keys)[0]]
    return Words(
        words.distinct,
        packed_keys.astype(np.int32),
        np.bincount(packed_keys >> 32, minlength=len(words.lengths)),
    )


def _join_spelled_out(words: Words) -> Words:
    """Merge three or more consecutive single letters, such as ``f o o l``, into one word."""
    stripped = pc.utf8_rtrim(words.distinct, string.punctuation)
    is_letter = np.asarray(
        pc.and_(pc.equal(pc.utf8_length(stripped), 1), pc.utf8_is_alpha(stripped)), bool
    )
    letter_positions = np.flatnonzero(is_letter[words.slots])
    text_indices = np.searchsorted(np.cumsum(words.lengths), letter_positions, "right")
    starts, lengths = runs(
        letter_positions - np.arange(len(letter_positions)) + text_indices
    )
    starts = starts[lengths >= 3]
    lengths = lengths[lengths >= 3]
    letter_runs = to_list_array(
        words.distinct.take(
            words.slots[concat_ranges(letter_positions[starts], lengths)]
        ),
        lengths,
    )

    indices = words.slots.copy()
    indices[letter_positions[starts]] = len(words.distinct) + np.arange(len(starts))
    n_removed = np.bincount(
        np.repeat(text_indices[starts], lengths - 1), minlength=len(words.lengths)
    )
    return Words(
        pa.concat_arrays([words.distinct, pc.binary_join(letter_runs, "")]),
        np.delete(indices, concat_ranges(letter_positions[starts] + 1, lengths - 1)),
        words.lengths - n_removed,
    )


class _SentenceScorer(Protocol):
    def margins(self, sentences: Words) -> np.ndarray: ...


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A sentence's margin is ``bias`` plus each word's kernel with ``landmarks``, times ``weights``."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    weights: np.ndarray
    bias: float

    def word_margins(self, words: pa.Array) -> np.ndarray:
        weights = self.weights.astype(np.float32)
        return np.concatenate(
            [
                [],
                *(
                    block @ weights
                    for block in self.kernel.blocks(words, self.landmarks)
                ),
            ]
        )

    def margins(self, sentences: Words) -> np.ndarray:
        word_margins = self.word_margins(sentences.distinct)[sentences.slots]
        return self.bias + reduce_lists(np.add, word_margins, sentences.lengths)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        sentences = Sentences.of(texts)
        max_margins = reduce_lists(
            np.maximum, self.margins(sentences.words), sentences.per_text, empty=-np.inf
        )
        return np.exp(-np.logaddexp(0, -2 * max_margins))

    def score(self, text: ColumnOrName) -> Column:
        """Score each text from 0 to 1, with the decision boundary at 0.5. A null or blank text scores 0."""
        return apply_text_udf(text, self.probabilities, "double", _SCORING_BATCH_BYTES)


@dataclass(frozen=True)
class _KeywordScorer:
    """Bootstrap scorer used before a model exists. A sentence scores above 0 if it contains a toxic keyword."""

    words: pa.Array
    excess_evidence: np.ndarray

    def margins(self, sentences: Words) -> np.ndarray:
        keyword_indices = np.asarray(
            pc.index_in(sentences.distinct, self.words).fill_null(-1)
        )
        word_margins = np.append(self.excess_evidence, -1.0)[keyword_indices][
            sentences.slots
        ]
        return reduce_lists(np.maximum, word_margins, sentences.lengths)


def fit_toxicity(
    labelled_df: DataFrame,
    max_rows: int = 12_000,
    n_landmarks: int = 384,
    cost: float = 10.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` rows of ``text`` and ``label`` (1 for toxic, 0 for clean).

    Rows are sampled by text hash and stay in Spark; only a few sentences per row are collected for the
    solver. ``cost`` trades off margin violations against the weight norm. Rows with any other label or
    without words are ignored, and duplicate rows count once. If either class is empty, the score
    is the smoothed fraction of toxic rows.
    """
    if not 0 < n_landmarks <= WORDS_PER_BATCH:
        raise ValueError(f"there must be 1 to {WORDS_PER_BATCH} landmarks")
    with Workspace(labelled_df.sparkSession, "toxicity") as workspace:
        sample_df = workspace.store(_sample_training_rows(labelled_df, max_rows))
        n_toxic, n_clean = sample_df.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
        if not n_toxic or not n_clean:
            bias = math.log((n_toxic + 1) / (n_clean + 2)) / 2
            return ToxicityModel(kernel, pa.array([], pa.string()), np.empty(0), bias)

        landmarks, scorer = _choose_landmarks(
            workspace.store(_count_words_by_label(sample_df)),
            n_toxic,
            n_clean,
            n_landmarks,
        )
        toxic, clean = _mine_training_sentences(sample_df, scorer)
        model = _train([(toxic, cost), (clean, -cost)], kernel, landmarks)
        for _ in range(_HARD_MINING_PASSES):
            mined_toxic, mined_clean = _mine_training_sentences(sample_df, model)
            toxic, clean = toxic | mined_toxic, clean | mined_clean
            augmented = (_augment_with_typos(toxic, model), _AUGMENTATION_WEIGHT * cost)
            model = _train(
                [(toxic, cost), augmented, (clean, -cost)], kernel, landmarks
            )
        return model


def _sample_training_rows(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    valid_df = labelled_df.filter(r"label IN (0, 1) AND text RLIKE r'\S'")
    hashed_df = valid_df.selectExpr(
        "text", "label = 1 AS toxic", "xxhash64(text, label) AS draw"
    )
    return sample_by_hash(hashed_df, col("draw"), max_rows).dropDuplicates(["draw"])


def _count_words_by_label(sample_df: DataFrame) -> DataFrame:
    """Return each word's document frequency in toxic and in clean texts."""
    counts_df = map_texts(
        sample_df, _count_batch_words, "word string, toxic long, clean long"
    ).filter("word != ''")
    return counts_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_batch_words(batch: pa.RecordBatch) -> Columns:
    sentences = Sentences.of(batch["text"])
    text_lengths = reduce_lists(np.add, sentences.words.lengths, sentences.per_text)
    words = _deduplicate_words(replace(sentences.words, lengths=text_lengths))
    is_toxic = np.repeat(batch["toxic"], words.lengths)
    counts = (
        np.bincount(words.slots[mask], minlength=len(words.distinct))
        for mask in (is_toxic, ~is_toxic)
    )
    return [words.distinct, *counts]


def _choose_landmarks(
    counts_df: DataFrame, n_toxic: int, n_clean: int, n: int
) -> tuple[pa.Array, _KeywordScorer]:
    """Select the words most associated with toxic texts, plus frequent clean words to offset spurious similarity.

    A word's evidence is the log-likelihood ratio of its toxic rate against the overall rate. It is
    significant if it exceeds the maximum that any word would be expected to reach by chance.
    """
    prior = n_toxic / (n_toxic + n_clean)
    toxic_rate = col("toxic") / (col("toxic") + col("clean"))
    clean_term = coalesce(col("clean") * log((1 - toxic_rate) / (1 - prior)), lit(0))
    evidence = col("toxic") * log(toxic_rate / prior) + clean_term
    candidates_df = counts_df.filter(col("toxic") * n_clean > col("clean") * n_toxic)
    scored_df = candidates_df.select(
        "word", toxic_rate.alias("share"), evidence.alias("evidence")
    )
    top_toxic = scored_df.orderBy(desc("evidence"), "word").limit(n - n // 8).toArrow()
    top_clean = counts_df.orderBy(desc("clean"), "word").limit(n // 8).toArrow()

    significance_threshold = math.log(counts_df.filter("toxic + clean > 1").count() + 2)
    excess = np.asarray(top_toxic["evidence"]) / significance_threshold - 1
    excess = np.minimum(
        excess, np.asarray(top_toxic["share"]) / _MIN_KEYWORD_PRECISION - 1
    )
    landmarks = sorted({*top_toxic["word"].to_pylist(), *top_clean["word"].to_pylist()})
    return pa.array(landmarks, pa.string()), _KeywordScorer(
        top_toxic["word"].combine_chunks(), excess
    )


def _mine_training_sentences(
    sample_df: DataFrame, scorer: _SentenceScorer
) -> tuple[set[str], set[str]]:
    """Return the toxic and clean training sentences, using the highest-scoring sentences of each text."""
    rows = map_texts(
        sample_df,
        lambda batch: _select_top_sentences(batch, scorer),
        "sentence string, toxic boolean",
    ).collect()
    # Word order within a sentence depends on the batch, so sort it to keep the model independent of batching.
    examples = {
        (" ".join(sorted(sentence.split(" "))), is_toxic) for sentence, is_toxic in rows
    }
    clean = {sentence for sentence, is_toxic in examples if not is_toxic}
    return {sentence for sentence, _ in examples} - clean, clean


def _select_top_sentences(batch: pa.RecordBatch, scorer: _SentenceScorer) -> Columns:
    sentences = Sentences.of(batch["text"])
    words = sentences.words
    text_indices = parent_indices(sentences.per_text)
    margins = scorer.margins(words)
    is_toxic = np.asarray(batch["toxic"])[text_indices]
    order = np.lexsort((-margins, text_indices))
    ranks = concat_ranges(0, sentences.per_text)
    has_known_label = ~is_toxic | (sentences.per_text[text_indices] == 1)
    selected = order[
        (ranks < SENTENCES_PER_TEXT) & (margins[order] > 0)
        | (ranks == 0) & has_known_label
    ]
    indices = words.slots[
        concat_ranges(
            lengths_to_offsets(words.lengths)[selected], words.lengths[selected]
        )
    ]
    return [
        pc.binary_join(
            to_list_array(words.distinct.take(indices), words.lengths[selected]), " "
        ),
        is_toxic[selected],
    ]


def _augment_with_typos(sentences: set[str], model: ToxicityModel) -> set[str]:
    """Insert a random letter into each sentence's most toxic word, so the model learns to tolerate typos."""
    word_lists = [sentence.split(" ") for sentence in sorted(sentences)]
    vocabulary = sorted({word for words in word_lists for word in words})
    margins = dict(
        zip(vocabulary, model.word_margins(pa.array(vocabulary, pa.string())))
    )
    rng, augmented = Random(0), set()
    for words in word_lists:
        top_word = max(words, key=margins.get)
        position = rng.randrange(1, max(2, len(top_word)))
        misspelled = (
            top_word[:position]
            + rng.choice(string.ascii_lowercase)
            + top_word[position:]
        )
        augmented.add(
            " ".join(misspelled if word == top_word else word for word in words)
        )
    return augmented


def _train(
    examples: list[tuple[set[str], float]],
    kernel: SubsequenceKernel,
    landmarks: pa.Array,
) -> ToxicityModel:
    """Fit the SVM on (sentences, cost) pairs, where a negative cost marks clean sentences."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks).astype(float)
    )
    is_nonzero = eigenvalues > 1e-6
    projection = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])

    sentences = pa.array(
        [sentence for group, _ in examples for sentence in sorted(group)], pa.string()
    )
    features = np.ones((len(sentences), projection.shape[1] + 1), np.float32)
    for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
        batch_slice = slice(start, start + _SENTENCES_PER_BATCH)
        words = Words.of(pc.split_pattern(sentences[batch_slice], " "))
        word_kernels = kernel.matrix(words.distinct, landmarks)[words.slots]
        features[batch_slice, :-1] = (
            np.add.reduceat(word_kernels, lengths_to_offsets(words.lengths)[:-1])
            @ projection
        )
    signed_costs = np.array(
        [cost for group, cost in examples for _ in group], np.float32
    )
    solution = _solve_svm(features, np.sign(signed_costs), np.abs(signed_costs))
    return ToxicityModel(
        kernel, landmarks, projection @ solution[:-1], float(solution[-1])
    )


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise ``|w|^2 / 2 + sum(cost * max(0, 1 - label * w.x)^2)`` by Newton steps (Keerthi and DeCoste, 2005)."""

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ weights.astype(np.float32)))

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ np.square(hinge_losses(weights))

    weights = np.zeros(features.shape[1])
    while True:
        violates_margin = hinge_losses(weights) > 0
        sqrt_costs = np.sqrt(costs[violates_margin])
        support = features[violates_margin] * sqrt_costs[:, None]
        hessian = np.eye(len(weights)) / 2 + support.T @ support
        step = (
            np.linalg.solve(hessian, support.T @ (sqrt_costs * labels[violates_margin]))
            - weights
        )
        best = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(best) >= (1 - _TOLERANCE) * objective(weights):
            return best
        weights = best
