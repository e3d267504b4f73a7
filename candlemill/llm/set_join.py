"""Exact Jaccard similarity join within one tile of sets, using set-relation skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017). Each set is an array of tokens sorted by a global token ordering.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from candlemill.llm.texts import (
    lengths_to_offsets,
    run_start_mask,
    offsets_to_segment_ids,
    concat_ranges,
)

_COLUMN_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityThreshold:
    """Minimum Jaccard similarity for a match, stored as a fraction for exact comparisons."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> SimilarityThreshold:
        if not 0 < similarity <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum token overlap required for sets of these sizes to match."""
        return -(
            -self.numerator * (size + other_size) // (self.numerator + self.denominator)
        )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to include the first token shared with any match."""
        return np.minimum(size, size + (-self.numerator * size // self.denominator) + 1)

    def extension(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix extension length, about a third of the prefix length.

        Extending the prefixes of matching sets by ``k`` tokens guarantees ``k`` more shared tokens.
        """
        return size * (self.denominator - self.numerator) // (3 * self.denominator)

    def reach(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given the first shared token's position."""
        return (size - position) * (
            self.numerator + self.denominator
        ) // self.numerator - size


class Tile:
    """Concatenated non-empty sets with an inverted index on their prefix tokens.

    Each token's posting list is split into blocks by set size, and each block is sorted by the
    token's position in the set. All sets in a block require the same overlap with a probe, so once
    an entry fails the position filter, the rest of the block is skipped.
    """

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, threshold: SimilarityThreshold
    ) -> None:
        self.sizes = np.diff(offsets)
        self._bounds = offsets
        self._threshold = threshold
        _, self._tokens, frequency = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        # Tokens that occur in only one set cannot contribute to an overlap.
        shared_idx = np.flatnonzero(frequency[self._tokens] > 1)
        self._shared = self._tokens[shared_idx]
        self._shared_bounds = np.searchsorted(shared_idx, offsets)
        self._column_of = np.full(len(frequency), -1)

        self._stride = self.sizes.max() + 1
        token, size, position, set_id = self._prefixes(np.arange(len(self.sizes)))
        block_key = token * self._stride + size
        order = np.lexsort((position, block_key))
        is_block_start = run_start_mask(block_key[order])
        self._block_keys = block_key[order][is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entry_keys = (np.cumsum(is_block_start) - 1) * self._stride + position[
            order
        ]
        self._entry_sets = set_id[order]

    def links(
        self, is_probe: np.ndarray, is_target: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all probe-target matches as ``(probes, targets, is_match[probe, target])``.

        Full overlaps are computed only for pivots. For probes that match a pivot, overlaps are
        derived incrementally from the pivot's using the few tokens that differ. The probes in each
        batch are therefore connected, and each probe is yielded exactly once.
        """
        is_pending = is_probe.copy()
        for pivot in np.flatnonzero(is_probe):
            if not is_pending[pivot]:
                continue
            is_pending[pivot] = False
            probes = np.array([pivot])
            candidates = self._candidates(probes)
            overlaps = self._overlaps(pivot, candidates)
            matched_probes = candidates[
                is_pending[candidates] & self._is_link(probes, candidates, overlaps)[0]
            ]
            if len(matched_probes):
                is_pending[matched_probes] = False
                probes = np.append(pivot, matched_probes)
                new_candidates = np.setdiff1d(
                    self._candidates(matched_probes), candidates, assume_unique=True
                )
                candidates = np.append(candidates, new_candidates)
                overlaps = np.append(overlaps, self._overlaps(pivot, new_candidates))
            targets = candidates[is_target[candidates]]
            overlaps = overlaps[is_target[candidates]]
            overlaps = overlaps + self._gains_over_first(probes, targets)
            yield probes, targets, self._is_link(probes, targets, overlaps)

    def _is_link(
        self, probes: np.ndarray, targets: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        min_overlap = self._threshold.overlap(
            self.sizes[probes, None], self.sizes[targets]
        )
        return (overlaps >= min_overlap) & (probes[:, None] != targets)

    def _prefixes(self, set_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the token, set size, position and set ID of every prefix entry of these sets."""
        lengths = self._threshold.prefix_length(self.sizes[set_ids])
        entry_sets = np.repeat(set_ids, lengths)
        position = concat_ranges(np.zeros_like(lengths), lengths)
        return (
            self._tokens[self._bounds[entry_sets] + position],
            self.sizes[entry_sets],
            position,
            entry_sets,
        )

    def _candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the IDs of sets that pass the prefix, size and position filters for any probe."""
        token, size, position, _ = self._prefixes(probes)
        probe_keys, inverse_idx = np.unique(
            token * self._stride + size, return_inverse=True
        )
        min_position = np.full(len(probe_keys), self._stride)
        np.minimum.at(min_position, inverse_idx, position)
        token, size = np.divmod(probe_keys, self._stride)
        max_size = np.minimum(
            self._threshold.reach(size, min_position), self._stride - 1
        )
        first_block = np.searchsorted(self._block_keys, token * self._stride)
        n_blocks = (
            np.searchsorted(self._block_keys, token * self._stride + max_size + 1)
            - first_block
        )

        # Use each block's first probe: it is the smallest, so it has the lowest required overlap.
        blocks, first_probe_idx = np.unique(
            concat_ranges(first_block, n_blocks), return_index=True
        )
        probe_size = np.repeat(size, n_blocks)[first_probe_idx]
        candidate_size = self._block_keys[blocks] % self._stride
        position_cutoff = np.maximum(
            0, candidate_size - self._threshold.overlap(probe_size, candidate_size) + 1
        )
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._entry_keys, blocks * self._stride + position_cutoff
        )
        return np.unique(self._entry_sets[concat_ranges(starts, ends - starts)])

    def _shared_tokens(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens each set shares with any other, and the set's index in ``set_ids``."""
        starts = self._shared_bounds[set_ids]
        lengths = self._shared_bounds[set_ids + 1] - starts
        return self._shared[concat_ranges(starts, lengths)], offsets_to_segment_ids(
            lengths_to_offsets(lengths)
        )

    def _occurrences(
        self, column_tokens: np.ndarray, set_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(row, column)`` indices of nonzeros in the set-token incidence matrix."""
        tokens, rows = self._shared_tokens(set_ids)
        self._column_of[column_tokens] = np.arange(len(column_tokens))
        columns = self._column_of[tokens]
        self._column_of[column_tokens] = -1
        return rows[columns >= 0], columns[columns >= 0]

    def _overlaps(self, pivot: int, set_ids: np.ndarray) -> np.ndarray:
        pivot_tokens = self._shared[
            self._shared_bounds[pivot] : self._shared_bounds[pivot + 1]
        ]
        return np.bincount(
            self._occurrences(pivot_tokens, set_ids)[0], minlength=len(set_ids)
        )

    def _gains_over_first(self, probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each probe-target overlap minus the first probe's overlap with that target."""
        tokens, probe_counts = np.unique(
            self._shared_tokens(probes)[0], return_counts=True
        )
        differing_tokens = tokens[probe_counts < len(probes)]
        deltas = np.zeros((len(probes), len(targets)), np.int32)
        for start in range(0, len(differing_tokens), _COLUMN_BATCH_SIZE):
            column_tokens = differing_tokens[start : start + _COLUMN_BATCH_SIZE]
            incidence = np.zeros(
                (len(probes) + len(targets), len(column_tokens)), np.float32
            )
            incidence[self._occurrences(column_tokens, np.append(probes, targets))] = 1
            deltas += (
                (incidence[: len(probes)] - incidence[0]) @ incidence[len(probes) :].T
            ).astype(np.int32)
        return deltas
