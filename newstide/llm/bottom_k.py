"""Shingle sets, bottom-k sketches and near-duplicate clustering within a single task.

A single hash function orders all shingles. Each set is stored as sorted hashes, so its sketch is its first
k values. The k smallest values across two sketches are a random sample of the union of the sets, and the
fraction present in both sketches estimates the Jaccard similarity (Broder, 1997).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from newstide.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from newstide.llm.words import Words, ngram_hashes, split_lower_case


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Sketches only prune candidate pairs; they never confirm a match. The false negative probability is at
    most ``miss_chance`` for a pair exactly at the threshold, and lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.least_estimate == 0:
            raise ValueError(
                "the sketches are too small for this threshold and miss chance"
            )

    @cached_property
    def least_estimate(self) -> float:
        """The similarity estimate below which a pair is pruned, derived from the binomial lower tail."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return sum(probability <= self.miss_chance for probability in cdf) / k

    def holds(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator()
        return intersection * threshold.denominator >= union * threshold.numerator

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle yields one hash."""
        words = Words.of(split_lower_case(texts))
        hashes, n = words.hashes(), self.shingle_words
        shingles = ngram_hashes(hashes, n)
        offsets = lengths_to_offsets(words.lengths).tolist()
        sets = []
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= n:
                sorted_shingles = np.sort(shingles[start : end - n + 1].view(np.int64))
                sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
            else:
                sets.append(ngram_hashes(hashes[start:end], end - start).view(np.int64))
        return sets


class ShingleTile:
    """A bounded batch of non-empty shingle sets, with an inverted index over their sketch values."""

    def __init__(
        self, shingles: np.ndarray, sizes: np.ndarray, config: SimilarityConfig
    ):
        self._resemblance = config
        distinct, self._values = np.unique(shingles, return_inverse=True)
        self._marked = np.zeros(len(distinct), bool)
        self._sizes = sizes
        self._starts = lengths_to_offsets(sizes)[:-1]
        self._retained = np.minimum(sizes, config.sketch_size)
        sketch_values = self._values[concat_ranges(self._starts, self._retained)]
        order = np.argsort(sketch_values)
        self._listed_values = sketch_values[order]
        self._listed_sets = parent_indices(self._retained)[order]
        self._listed_ranks = concat_ranges(0, self._retained)[order]

    def connect(self, labels: np.ndarray, pivot: int) -> np.ndarray:
        """Merge the clusters of all similar sets, keeping the smallest of their ``labels``.

        Sets already in the pivot's cluster are not queried: any similar set outside the cluster finds them
        in its own query. A tile of exact duplicates therefore needs only one query.
        """
        labels = labels.copy()
        for query in np.roll(np.arange(len(labels)), -pivot):
            if query == pivot or labels[query] != labels[pivot]:
                matches = self._verified(
                    query, self._candidates(query, labels != labels[query])
                )
                labels_to_merge = np.append(labels[matches], labels[query])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _set(self, index: int) -> np.ndarray:
        return self._values[
            self._starts[index] : self._starts[index] + self._sizes[index]
        ]

    def _candidates(self, query: int, eligible: np.ndarray) -> np.ndarray:
        """Return the eligible sets that share a sketch value with ``query`` and pass the Jaccard estimate."""
        k = self._resemblance.sketch_size
        sketch = self._set(query)[:k]
        starts = np.searchsorted(self._listed_values, sketch)
        lengths = np.searchsorted(self._listed_values, sketch, "right") - starts
        postings = concat_ranges(starts, lengths)
        query_ranks = parent_indices(lengths)
        candidate_ranks = np.full((len(eligible), len(sketch)), -1, np.int32)
        candidate_ranks[self._listed_sets[postings], query_ranks] = self._listed_ranks[
            postings
        ]

        candidates = np.flatnonzero(eligible & (candidate_ranks >= 0).any(axis=1))
        is_shared = candidate_ranks[candidates] >= 0
        shared_cumsum = is_shared.cumsum(axis=1, dtype=np.int32)
        union_ranks = (
            np.arange(len(sketch)) + candidate_ranks[candidates] - (shared_cumsum - 1)
        )
        union_sizes = np.minimum(
            k, len(sketch) + self._retained[candidates] - shared_cumsum[:, -1]
        )
        estimates = (is_shared & (union_ranks < k)).sum(axis=1) / union_sizes
        return candidates[estimates >= self._resemblance.least_estimate]

    def _verified(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity to ``query`` meets the threshold."""
        sizes = self._sizes[candidates]
        self._marked[self._set(query)] = True
        n_shared = reduce_lists(
            np.add,
            self._marked[self._values[concat_ranges(self._starts[candidates], sizes)]],
            sizes,
        )
        self._marked[self._set(query)] = False
        return candidates[
            self._resemblance.holds(n_shared, self._sizes[query] + sizes - n_shared)
        ]
