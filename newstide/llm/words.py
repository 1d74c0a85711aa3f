"""Tokenization and word hashing within a task. Words are delimited by ASCII whitespace."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from newstide.llm.arrays import list_lengths

# Two odd multipliers with evenly distributed bits, taken from the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, returning null for a text with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def split_lower_case(texts: pa.Array) -> pa.ListArray:
    """Like ``split_words``, with ASCII letters lowercased."""
    return split_words(pc.ascii_lower(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = np.asarray(strings.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def extend_hashes(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word to it."""
    mixed = sequences * _STEP + words
    mixed ^= mixed >> 32
    mixed *= _SCRAMBLE
    mixed ^= mixed >> 29
    return mixed


def sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray], values: np.ndarray, n: int
) -> np.ndarray:
    """Reduce each sliding window of ``n`` values by repeated doubling. The last two halves may overlap."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        values = combine(values[:-step], values[step:])
        window_size = window_size + step
    return values


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive word hashes."""
    return sliding_reduce(extend_hashes, words, n)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``slots`` are indices into ``distinct``, and ``lengths`` are word counts per text."""

    distinct: pa.Array
    slots: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, np.asarray(encoded.indices), list_lengths(word_lists)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, in text order."""
        return hash_strings(self.distinct)[self.slots]
