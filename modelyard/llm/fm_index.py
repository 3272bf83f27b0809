"""An FM-index (Ferragina and Manzini, 2000) over one shard's token ids, with vectorised phrase search."""

import numpy as np

from modelyard.llm.arrays import list_offsets, ranges, run_starts

SUFFIX_SAMPLE_INTERVAL = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]

    sorted_suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_run_start = run_starts(keys[sort_order])
        sorted_suffixes[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return sorted_suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self.before = list_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self.before[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level by following ``bits``, with zeros stably partitioned before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet tree with one bit vector per level, in the matrix layout of Claude and Navarro (2012).

    Branching on the least significant bit first keeps the leaves in symbol order. A top-down traversal therefore
    yields a symbol's rank plus the number of smaller symbols, so no cumulative count table is needed.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self.levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. Defaults to the symbol at that position."""
        for level, bit_vector in enumerate(self.levels):
            positions = bit_vector.descend(
                positions,
                bit_vector.at(positions) if symbols is None else symbols >> level & 1,
            )
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of ``symbols`` in a wavelet tree, with a suffix array sampled every 16 text positions."""

    def __init__(self, symbols: np.ndarray):
        sorted_suffixes = suffix_array(symbols)
        is_sampled = sorted_suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self.size = len(symbols)
        self.transform = WaveletTree(symbols[sorted_suffixes - 1])
        self.sampled = RankBitVector(is_sampled)
        self.samples = sorted_suffixes[is_sampled]

    def search(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match.

        Phrase ``i`` is the first ``lengths[i]`` symbols of its row; a phrase with a negative symbol never matches.
        Backward search reads each phrase from right to left, narrowing the matching suffix array range.
        """
        bounds = np.tile([[0], [self.size]], len(phrases))
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((bounds[0] < bounds[1]) & (column < lengths))
            symbols = phrases[active, column]
            bounds[:, active] = self.transform.sorted_rank(
                bounds[:, active], symbols
            ) * (symbols >= 0)
        match_counts = bounds[1] - bounds[0]
        return np.repeat(np.arange(len(phrases)), match_counts), self._locate(
            ranges(bounds[0], match_counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = self.transform.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
