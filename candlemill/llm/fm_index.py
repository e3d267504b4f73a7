"""An FM-index over the symbols of one shard, with vectorized batch search."""

import numpy as np

from candlemill.llm.suffix_arrays import suffix_array
from candlemill.llm.texts import lengths_to_offsets


class BitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (
            self._words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)
        ).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[at >> 6] + np.bitwise_count(self._words[at >> 6] & mask)


class WaveletTree:
    """A symbol sequence stored as one bit vector per symbol bit.

    Uses the pointerless wavelet matrix layout: each level stores its nodes contiguously, left
    children first, so a single rank query maps an element to its position on the next level.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self._levels = []
        for shift in reversed(range((n_symbols - 1).bit_length())):
            is_right = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(is_right)))
            symbols = np.concatenate(
                (symbols.compress(~is_right), symbols.compress(is_right))
            )
        self._leaf_starts = self._descend(
            np.arange(n_symbols), np.zeros(n_symbols, np.int64)
        )

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, level in self._levels:
            n_ones = level.rank(at)
            at = np.where(symbols >> shift & 1, level.zeros + n_ones, at - n_ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position in ``at``."""
        return self._descend(symbols, at) - self._leaf_starts[symbols]

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(at)
        for _, level in self._levels:
            is_right, n_ones = level[at], level.rank(at)
            symbols = symbols << 1 | is_right
            at = np.where(is_right, level.zeros + n_ones, at - n_ones)
        return symbols, at - self._leaf_starts[symbols]


class FmIndex:
    """The Burrows-Wheeler transform of symbols in ``[1, n_symbols)``, stored in a wavelet tree.

    The suffix array is sampled at every ``sample_rate``-th text position.
    """

    def __init__(
        self, symbols: np.ndarray, n_symbols: int, sample_rate: int = 16
    ) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_order = suffix_array(text)
        self._transform = WaveletTree(text[suffix_order - 1], n_symbols)
        self._smaller = lengths_to_offsets(np.bincount(text, minlength=n_symbols))
        is_sampled = suffix_order % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_order[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the occurrence count of each phrase.

        Phrases are given as ranges of ``symbols``. Backward search narrows the range of matching
        rows one symbol at a time. A phrase containing a negative symbol never matches.
        """
        n_unknown = lengths_to_offsets(symbols < 0)
        in_vocabulary = n_unknown[starts + lengths] == n_unknown[starts]
        low = np.zeros(len(starts), np.int64)
        high = in_vocabulary * self._smaller[-1]
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (step < lengths))
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            for bound in (low, high):
                bound[active] = self._smaller[symbol] + self._transform.rank(
                    symbol, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF-mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            sample_idx = self._is_sampled.rank(rows[is_sampled])
            positions[pending[is_sampled]] = self._samples[sample_idx] + steps
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions
