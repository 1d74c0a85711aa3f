"""A compressed FM-index (Ferragina and Manzini, 2000) over the word sequences of one shard.

The index stores the Burrows-Wheeler transform in a wavelet tree, along with the longest common prefix (LCP)
array. It stores neither the text nor its suffix array. All operations are vectorized over batches of queries.
"""

import numpy as np

from newstide.llm.arrays import lengths_to_offsets


class RankBitVector:
    """A packed bit vector supporting rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.uint32
        )
        self._below = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        self.nbytes = self._words.nbytes + self._before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        rank_in_word = np.bitwise_count(
            self._words.take(word_indices) & self._below.take(positions & 63)
        )
        return np.add(self._before.take(word_indices), rank_in_word, dtype=np.int64)


class WaveletTree:
    """Supports rank queries over a sequence that contains every symbol from 0 to its maximum.

    Each node splits its symbol range into halves of similar total frequency. Frequent symbols therefore have
    short paths, and the tree uses at most two bits per symbol more than the sequence's entropy.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = cum_counts = lengths_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        bits = []
        sizes = []
        splits = []
        children = []
        n_nodes = 1
        self._depths = np.zeros(high[0], np.int8)
        while len(low):
            midpoint = (cum_counts[low] + cum_counts[high]) / 2
            split = np.searchsorted(cum_counts, midpoint)
            split = np.clip(
                split
                - (midpoint - cum_counts[split - 1] < cum_counts[split] - midpoint),
                low + 1,
                high - 1,
            )
            sizes.append(cum_counts[high] - cum_counts[low])
            splits.append(split)
            bits.append(sequence >= np.repeat(split, sizes[-1]))

            # The next level holds all left children followed by all right children, excluding leaves.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            self._depths[low[~is_internal]] = len(bits)
            children.append(
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T
            )
            sequence = np.concatenate([sequence[~bits[-1]], sequence[bits[-1]]])
            sequence = sequence[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            n_nodes = n_nodes + is_internal.sum()

        self.bits = RankBitVector(np.concatenate(bits))
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children).ravel()
        self._starts = lengths_to_offsets(np.concatenate(sizes))
        self._ones_before = self.bits.rank(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol before its position. ``positions`` may have several rows, with one column per symbol."""
        # Sort by descending depth so that the queries still active at each level form a prefix.
        depths = self._depths.take(symbols)
        order = np.argsort(-depths, kind="stable")
        symbols = symbols.take(order)
        positions = positions.take(order, axis=-1)
        nodes = np.zeros_like(order)
        for n_active in len(order) - np.cumsum(np.bincount(depths))[:-1]:
            nodes = nodes[:n_active]
            active_positions = positions[..., :n_active]
            is_right = symbols[:n_active] >= self._splits.take(nodes)
            ones = self.bits.rank(
                self._starts.take(nodes) + active_positions
            ) - self._ones_before.take(nodes)
            active_positions[:] = np.where(is_right, ones, active_positions - ones)
            nodes = self._children.take(2 * nodes + is_right)
        ranks = np.empty_like(positions)
        ranks[..., order] = positions
        return ranks


class FmIndex:
    """An index of texts whose symbols are consecutive integers from 0. Matches never cross text boundaries.

    ``lengths`` gives the number of symbols in each text. Texts flagged in ``is_repeated`` are counted twice.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, is_repeated: np.ndarray
    ):
        text = np.insert(symbols + 1, lengths_to_offsets(lengths)[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._repeated = RankBitVector(
            np.repeat(is_repeated, lengths + 1)[suffix_array]
        )
        # Level j holds the minimum LCP of each aligned block of 2^j suffixes.
        self._least = [np.pad(lcp, 1).astype(np.min_scalar_type(lengths.max()))]
        while len(level := self._least[-1]) > 1:
            self._least.append(
                np.minimum(level[::2], np.pad(level[1::2], (0, len(level) % 2)))
            )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, occurrences: int
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position that occurs at least ``occurrences`` times.

        Backward search runs on all query texts in lockstep. When a match can't be extended to the left, it is
        truncated on the right until its suffix range widens (Ohlebusch et al., 2010).
        """
        statistics = np.zeros(len(symbols), np.int64)
        offsets = lengths_to_offsets(lengths)
        starts, pos = offsets[:-1], offsets[1:] - 1
        low = np.zeros_like(pos)
        high = np.full_like(pos, self._size)
        match_len = np.zeros_like(pos)
        while (active := pos >= starts).any():
            starts = starts[active]
            pos = pos[active]
            low = low[active]
            high = high[active]
            match_len = match_len[active]
            new_low, new_high = self._prepend(symbols[pos] + 1, low, high)
            extend = self._occurrences(new_low, new_high) >= occurrences
            shorten = ~extend & (match_len > 0)
            low[extend], high[extend] = new_low[extend], new_high[extend]
            low[shorten], high[shorten], match_len[shorten] = self._shorten(
                low[shorten], high[shorten]
            )
            match_len += extend
            statistics[pos] = match_len
            pos -= ~shorten
        return statistics

    def _prepend(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run one backward search step, returning the suffix ranges after prepending a symbol to each match."""
        return self._transform.smaller[symbols] + self._transform.rank(
            symbols, np.stack([low, high])
        )

    def _occurrences(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high - low + self._repeated.rank(high) - self._repeated.rank(low)

    def _shorten(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each suffix range and the length of its common prefix."""
        length = np.maximum(self._least[0][low], self._least[0][high])
        min_lcp = np.maximum(length, 1)
        low = np.where(length > 0, self._next_below(low, min_lcp, -1), 0)
        return (
            low,
            np.where(length > 0, self._next_below(high, min_lcp, 1), self._size),
            length,
        )

    def _next_below(
        self, positions: np.ndarray, length: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the nearest suffixes in ``direction`` whose LCP with their predecessor is below ``length``.

        Uses exponential search, skipping blocks with no such suffix in increasing and then decreasing sizes.
        """

        def skip_block(positions: np.ndarray, level: int) -> np.ndarray:
            block = positions >> level
            past_block = (block + 1) << level if direction > 0 else (block << level) - 1
            return np.where(self._least[level][block] >= length, past_block, positions)

        top_level = 0
        while ((next_positions := skip_block(positions, top_level)) != positions).any():
            positions, top_level = next_positions, top_level + 1
        for level in reversed(range(top_level)):
            positions = skip_block(positions, level)
        return positions


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling.

    Each separator (0) gets a unique rank, so the number of passes depends only on the longest single text.
    """
    separator_ranks = np.cumsum(text == 0)
    keys = np.where(text == 0, separator_ranks, separator_ranks[-1] + text)
    ranks_by_level = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.empty(len(text), np.int32)
        ranks[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=0) > 0)
        if ranks[suffix_array[-1]] == len(text):
            break
        span = 1 << len(ranks_by_level)
        ranks_by_level.append(ranks)
        keys = ranks.astype(np.int64) << 32 | np.pad(ranks[span:], (0, span))

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp
