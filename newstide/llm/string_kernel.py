"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Two words are similar if they share three-character subsequences. A subsequence may skip characters, with
a penalty for each, so inserting a letter into a word preserves its existing subsequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newstide.llm.arrays import to_utf8_bytes, parent_indices, concat_ranges, runs

# Each sort key packs three 15-bit characters, a 12-bit word index and a 6-bit gap length.
_CHARACTER_BITS, _WORD_BITS, _GAP_BITS = 15, 12, 6
WORDS_PER_BATCH = 1 << _WORD_BITS

# Small enough that the inner products with one batch of words fit in the CPU cache.
_LANDMARKS_PER_BATCH = 8

SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubsequenceKernel:
    """The cosine similarity of two words' subsequence weights, raised to the power ``degree``.

    Each skipped character multiplies a weight by ``decay``. At most ``max_gap`` may be skipped, which
    keeps the cost linear in the word length. The two word boundaries count as characters.
    """

    decay: float = 0.7
    max_gap: int = 3
    degree: int = 4

    def blocks(self, words: pa.Array, landmarks: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in row blocks, for at most ``WORDS_PER_BATCH`` landmarks."""
        codes, landmark_indices, weights = self._subsequences(landmarks)
        groups, offsets = np.divmod(landmark_indices, _LANDMARKS_PER_BATCH)
        by_group = {
            n: (codes[groups == n], offsets[groups == n], weights[groups == n])
            for n in np.unique(groups)
        }
        for start in range(0, len(words), WORDS_PER_BATCH):
            batch = words[start : start + WORDS_PER_BATCH]
            word_entries = self._subsequences(batch)
            block = np.zeros((len(landmarks), len(batch)), np.float32)
            for group, landmark_entries in by_group.items():
                rows = block[group * _LANDMARKS_PER_BATCH :][:_LANDMARKS_PER_BATCH]
                rows[:] = cosines = _inner_products(
                    landmark_entries, word_entries, rows.shape
                )
                for _ in range(1, self.degree):
                    rows *= cosines
            yield block.T

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        blocks = [
            np.empty((0, len(landmarks)), np.float32),
            *self.blocks(words, landmarks),
        ]
        return np.ascontiguousarray(np.concatenate(blocks))

    def _subsequences(self, words: pa.Array) -> SparseEntries:
        """Return L2-normalised word vectors as (subsequence, word index, weight) entries, sorted by subsequence."""
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        characters = np.frombuffer(
            to_utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        characters = characters.astype(np.int64) % (1 << _CHARACTER_BITS)
        word_indices = parent_indices(np.asarray(pc.utf8_length(padded)))
        keys = []
        for second, third in combinations(range(1, 3 + self.max_gap), 2):
            codes = (
                characters[:-third] << _CHARACTER_BITS
                | characters[second : second - third]
            )
            codes = codes << _CHARACTER_BITS | characters[third:]
            entries = (
                codes << _WORD_BITS | word_indices[third:]
            ) << _GAP_BITS | third - 2
            keys.append(entries[word_indices[:-third] == word_indices[third:]])
        keys = np.sort(np.concatenate(keys))
        starts, _ = runs(keys >> _GAP_BITS)
        weights = np.add.reduceat(
            (self.decay ** np.arange(self.max_gap + 1))[keys & (1 << _GAP_BITS) - 1],
            starts,
        )
        entries = keys[starts] >> _GAP_BITS
        word_indices = entries & WORDS_PER_BATCH - 1
        return (
            entries >> _WORD_BITS,
            word_indices,
            weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
        )


def _inner_products(
    rows: SparseEntries, columns: SparseEntries, shape: tuple[int, int]
) -> np.ndarray:
    """Compute pairwise inner products of two sets of sparse vectors by joining on the subsequence code."""
    (row_codes, row_indices, row_weights), (col_codes, col_indices, col_weights) = (
        rows,
        columns,
    )
    match_starts = np.searchsorted(col_codes, row_codes)
    n_matches = np.searchsorted(col_codes, row_codes, "right") - match_starts
    matches = concat_ranges(match_starts, n_matches)
    flat_indices = np.repeat(row_indices * shape[1], n_matches) + col_indices.take(
        matches
    )
    products = np.repeat(row_weights, n_matches) * col_weights.take(matches)
    return (
        np.bincount(flat_indices, products, shape[0] * shape[1])
        .astype(np.float32)
        .reshape(shape)
    )
