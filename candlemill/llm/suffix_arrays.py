"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

import numpy as np

from candlemill.llm.texts import run_start_mask, sliding_uint64

# Target number of text chunks that the vectorized Kasai scan processes in parallel.
_LANES = 1 << 14


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using Larsson-Sadakane.

    Suffixes are first grouped by as many leading symbols as fit in a machine word. Each pass then
    sorts only the groups that still have ties, by the rank of the suffix ``depth`` positions ahead,
    which doubles the sorted prefix length. A group's rank is its first slot, counted from 1.
    """
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    position_bits = n.bit_length()
    keys, depth = _pack_leading_symbols(symbols, 63 - position_bits)
    suffixes = slots = np.arange(n)
    order = np.empty(n, np.int64)
    # The extra entry is the empty suffix, which sorts before all others.
    ranks = np.zeros(n + 1, np.int32)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, position_bits)
        order[slots] = suffixes
        is_group_start = run_start_mask(keys)
        new_ranks = np.maximum.accumulate(is_group_start * (slots + 1))
        ranks[suffixes] = new_ranks
        is_group_start[:-1] &= is_group_start[1:]
        unsorted = np.flatnonzero(~is_group_start)
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = new_ranks[unsorted] << position_bits | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return order


def _pack_leading_symbols(symbols: np.ndarray, max_bits: int) -> tuple[np.ndarray, int]:
    """Return each suffix's leading symbols packed into ``max_bits`` bits, and the symbol count."""
    codes = np.cumsum(np.bincount(symbols) > 0)
    symbol_bits = int(codes[-1]).bit_length()
    depth = min(max_bits // symbol_bits, len(symbols))
    encoded = codes[symbols]
    keys = encoded.copy()
    for offset in range(1, depth):
        keys <<= symbol_bits
        keys[:-offset] |= encoded[offset:]
    return keys, depth


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    # Sorting packed integers directly is several times faster than argsort.
    packed = keys << position_bits
    packed |= suffixes
    packed.sort()
    return packed >> position_bits, packed & ((1 << position_bits) - 1)


def lcp_array(data: bytes, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, up to ``limit`` bytes.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one from one suffix to the next,
    so the comparison resumes from there. The scan is vectorized across many chunks of the text and
    compares eight bytes at a time.
    """
    n = len(data)
    words = sliding_uint64(data)
    predecessors = np.empty(n, np.int32)
    predecessors[order] = np.append(n, order[:-1])[:n]
    lcp = np.empty(n, np.int32)
    chunk_size = n // _LANES | 1
    match_lengths = np.zeros(-(-n // chunk_size), np.int64)
    for step in range(chunk_size):
        starts = np.arange(step, n, chunk_size)
        prev_starts = predecessors[step::chunk_size]
        max_lengths = np.minimum(limit, n - np.maximum(starts, prev_starts))
        match_lengths = np.clip(match_lengths[: len(starts)] - 1, 0, max_lengths)
        lanes = np.arange(len(starts))
        while len(lanes):
            offsets = match_lengths[lanes]
            difference = (
                words[starts[lanes] + offsets] ^ words[prev_starts[lanes] + offsets]
            )
            equal_bytes = (
                np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
            )
            match_lengths[lanes] = offsets = offsets + equal_bytes
            lanes = lanes[(equal_bytes == 8) & (offsets < max_lengths[lanes])]
        lcp[step::chunk_size] = match_lengths = np.minimum(match_lengths, max_lengths)
    return lcp[order]
