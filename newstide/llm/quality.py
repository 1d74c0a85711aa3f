"""A quality classifier: regularised quadratic discriminant analysis on document features (Friedman, 1989).

Each class is modelled as a Gaussian over language-independent features. Spark aggregates the moments of
all labelled rows, so training needs no sampling, and only two small matrices are collected to the driver.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstide.functions.arrays import ColumnOrName
from newstide.llm.arrays import (
    to_utf8_bytes,
    parent_indices,
    concat_ranges,
    reduce_lists,
    runs,
)
from newstide.llm.tasks import Columns, map_texts, apply_text_udf
from newstide.llm.words import Words, ngram_hashes, split_lower_case

_PROSE_PUNCTUATION = ".,;:?'\"-()"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "line_breaks": "\n",
}
_WORD_FEATURES = ("short_words", "doubled_words", "top_word", "worn_trigrams")
FEATURE_NAMES = ("words", "word_length", *_CHARACTER_CLASSES, *_WORD_FEATURES)

_SHORT_WORD_LENGTH = 3
# Keeps the covariance matrix invertible when a feature is constant across the training rows.
_MIN_VARIANCE = 1e-4


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order.

    Sizes are log-transformed and ratios get the arcsine square root transform, so that both are
    approximately normally distributed.
    """
    text_bytes, n_bytes = to_utf8_bytes(texts)
    words = Words.of(split_lower_case(texts))
    n_words = words.lengths
    text_indices = parent_indices(words.lengths)
    word_lengths = np.asarray(pc.utf8_length(words.distinct))[words.slots]

    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[text_bytes]
    matches = np.flatnonzero(byte_classes)
    match_text_indices = np.searchsorted(np.cumsum(n_bytes), matches, "right")
    ratios = [
        np.bincount(
            match_text_indices[byte_classes[matches] == class_id], minlength=len(texts)
        )
        / np.maximum(n_bytes, 1)
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    ]

    positions = concat_ranges(0, n_words)
    is_trigram_end = positions[2:] >= 2
    trigrams = ngram_hashes(words.slots.astype(np.uint64), 3)[is_trigram_end]
    word_counts = [
        reduce_lists(np.add, word_lengths <= _SHORT_WORD_LENGTH, n_words),
        reduce_lists(
            np.add, (positions > 0) & (words.slots == np.roll(words.slots, 1)), n_words
        ),
        _count_repeats(np.maximum, words.slots, text_indices, len(texts)),
        _count_repeats(
            np.add,
            trigrams.astype(np.uint32),
            text_indices[2:][is_trigram_end],
            len(texts),
        ),
    ]
    ratios += [count / np.maximum(n_words, 1) for count in word_counts]
    sizes = [
        n_words,
        reduce_lists(np.add, word_lengths, n_words) / np.maximum(n_words, 1),
    ]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])


def _count_repeats(
    reducer: np.ufunc, values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count each 32-bit value's occurrences beyond the second, and return their sum or maximum per text.

    A second occurrence is ignored because good texts have them too, such as a title repeated in a footer.
    """
    keys = np.sort(text_indices << 32 | values)
    starts, counts = runs(keys)
    return reduce_lists(
        reducer,
        np.maximum(counts - 2, 0),
        np.bincount(keys[starts] >> 32, minlength=n_texts),
    )


@dataclass(frozen=True)
class ClassDensity:
    """A multivariate Gaussian with a precomputed whitening matrix (the covariance's inverse Cholesky factor)."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "ClassDensity":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    prior_log_odds: float
    densities: tuple[ClassDensity, ClassDensity] | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        log_odds = np.full(len(texts), self.prior_log_odds)
        features = extract_quality_features(texts)
        if self.densities is not None:
            negative, positive = self.densities
            log_odds += positive.log_density(features) - negative.log_density(features)
        has_words = features[:, FEATURE_NAMES.index("words")] > 0
        return np.where(has_words, np.exp(-np.logaddexp(0, -log_odds)), 0.0)

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is high quality. Null or blank texts score 0."""
        return apply_text_udf(text, self.probabilities, "double")


def fit_quality(
    labelled_df: DataFrame, pooling: float = 0.75, shrinkage: float = 0.02
) -> QualityModel:
    """Fit the classifier on ``text`` and ``label`` columns, where 1 is high quality and 0 is low quality.

    ``pooling`` blends each class's covariance with the mean of both, and ``shrinkage`` then shrinks it
    towards its own diagonal. Rows with any other label or a null text are ignored, and duplicate rows
    are all counted. If either class is empty, the score falls back to the smoothed positive rate.
    """
    moments = _class_moments(
        labelled_df.filter("label IN (0, 1) AND text IS NOT NULL").select(
            "text", "label"
        )
    )
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds, None)

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = (1 - pooling) * covariances + pooling * covariances.mean(axis=0)
    regularised = (1 - shrinkage) * pooled + (
        shrinkage * pooled + _MIN_VARIANCE
    ) * np.eye(len(FEATURE_NAMES))
    return QualityModel(prior_log_odds, tuple(map(ClassDensity.of, means, regularised)))


def _class_moments(labelled_df: DataFrame) -> np.ndarray:
    """Sum the outer products ``x x^T`` per class, where ``x`` is a row's feature vector with 1 prepended."""
    shape = (2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1)

    def compute_partial_sums(batch: pa.RecordBatch) -> Columns:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), extract_quality_features(batch["text"])]
        )
        class_matrices = [
            design_matrix[np.asarray(batch["label"]) == label] for label in (0, 1)
        ]
        sums = np.ravel([matrix.T @ matrix for matrix in class_matrices])
        return [np.arange(len(sums)), sums]

    sums_df = (
        map_texts(labelled_df, compute_partial_sums, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    moments = np.zeros(shape)
    for flat_index, total in sums_df.collect():
        moments.flat[flat_index] = total
    return moments
