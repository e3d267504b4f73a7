"""Find duplicate fixed-width byte windows in a shard of passages using a suffix array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from candlemill.llm.frames import DOCUMENT_KEY
from candlemill.llm.suffix_arrays import lcp_array, suffix_array
from candlemill.llm.texts import (
    GOLDEN_RATIO_64,
    PackedTexts,
    lengths_to_offsets,
    run_start_mask,
    sliding_uint64,
    concat_ranges,
    mix64,
)


@dataclass(frozen=True)
class WindowGroups:
    """Sorted windows grouped by content. Group ``i`` starts at index ``firsts[i]``."""

    starts: np.ndarray
    doc_ids: np.ndarray
    firsts: np.ndarray

    def earliest(self) -> np.ndarray:
        """Return the minimum document ID in each group."""
        return np.minimum.reduceat(self.doc_ids, self.firsts)

    def later_than(self, min_doc_ids: np.ndarray) -> np.ndarray:
        """Return offsets of windows whose document ID exceeds ``min_doc_ids`` for their group."""
        group_sizes = np.diff(self.firsts, append=len(self.starts))
        return self.starts[self.doc_ids > np.repeat(min_doc_ids, group_sizes)]


class Shard:
    """Concatenated passages ``(doc_id, text_hash, offset, text)`` of at least ``width`` bytes each.

    A window is a ``width``-byte slice of a single passage, identified by its start offset.
    """

    def __init__(self, passages: pa.RecordBatch, width: int) -> None:
        self.passages, self.width = passages, width
        self.texts = PackedTexts.of(passages["text"])
        self.is_window = np.ones(len(self.texts.data), bool)
        tail_lengths = np.full(len(passages), width - 1)
        self.is_window[
            concat_ranges(self.texts.bounds[1:] - tail_lengths, tail_lengths)
        ] = False

    def sorted_windows(self, repeated_only: bool) -> WindowGroups:
        """Group identical windows: adjacent sorted suffixes with a common ``width``-byte prefix."""
        data = self.texts.data
        suffixes = suffix_array(np.frombuffer(data, np.uint8))
        matches_prev = lcp_array(data, suffixes, self.width) == self.width
        if repeated_only:
            repeated_idx = np.flatnonzero(matches_prev | np.roll(matches_prev, -1))
            suffixes = suffixes[repeated_idx]
            matches_prev = matches_prev[repeated_idx]
        valid_idx = np.flatnonzero(self.is_window[suffixes])
        starts = suffixes[valid_idx]
        group_ids = np.cumsum(~matches_prev)[valid_idx]
        doc_ids = np.repeat(self.passages["doc_id"].to_numpy(), self.texts.lengths)[
            starts
        ]
        return WindowGroups(starts, doc_ids, np.flatnonzero(run_start_mask(group_ids)))

    def contents(self, starts: np.ndarray) -> np.ndarray:
        """Return the windows at ``starts`` as byte strings that sort in suffix array order."""
        data = self.texts.data
        return np.ndarray(
            len(data) - self.width + 1, f"S{self.width}", data, strides=(1,)
        )[starts]

    def mark(self, starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask over all byte offsets that is true at ``starts``."""
        mask = np.zeros_like(self.is_window)
        mask[starts] = True
        return mask

    def anchored_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Split all windows into ``(start, end)`` runs by anchor; return the runs and anchors.

        A window's anchor is its minimizer: the minimum hash over its substrings of about half its
        length. Identical windows have the same anchor regardless of position, and adjacent windows
        usually share one.
        """
        data = self.texts.data
        substring_length = 8 * max(1, self.width // 16)
        chunk_hashes = sliding_uint64(data + bytes(self.width)) * GOLDEN_RATIO_64
        chunk_hashes ^= chunk_hashes >> np.uint64(32)
        hashes = chunk_hashes
        for offset in range(8, substring_length, 8):
            hashes = hashes[:-8] * GOLDEN_RATIO_64 + chunk_hashes[offset:]
        n_covered = 1
        n_substrings = self.width - substring_length + 1
        while n_covered < n_substrings:
            step = min(n_covered, n_substrings - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        boundaries = np.flatnonzero(run_start_mask(hashes[: len(data)], self.is_window))
        runs = np.stack((boundaries[:-1], boundaries[1:]))[
            :, self.is_window[boundaries[:-1]]
        ]
        return runs, mix64(hashes[runs[0]])

    def spans(self, runs: np.ndarray) -> pa.RecordBatch:
        """Convert runs of windows to ``(start, end)`` byte spans within their documents."""
        passage_idx = np.searchsorted(self.texts.bounds, runs[0], "right") - 1
        shift = (self.passages["offset"].to_numpy() - self.texts.bounds[:-1])[
            passage_idx
        ]
        keys = {name: self.passages[name].take(passage_idx) for name in DOCUMENT_KEY}
        start, end = runs + shift
        return pa.record_batch({**keys, "start": start, "end": end + self.width - 1})

    def excerpts(self, runs: np.ndarray) -> pa.RecordBatch:
        """Extract one passage per run, containing exactly that run's windows."""
        lengths = runs[1] - runs[0] + self.width - 1
        data = self.texts.data
        excerpt_bytes = b"".join(
            data[start : start + n]
            for start, n in zip(runs[0].tolist(), lengths.tolist())
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
            pa.py_buffer(excerpt_bytes),
        ]
        metadata = (
            self.spans(runs).drop_columns("end").rename_columns({"start": "offset"})
        )
        texts = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
        return metadata.append_column("text", texts)


def find_marked_runs(mask: np.ndarray) -> np.ndarray:
    """Return the maximal runs of true values as a row of starts and a row of exclusive ends."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


class MergedWindows:
    """Sorted index of the distinct windows in merged shards, each with its minimum document ID."""

    def __init__(self, width: int) -> None:
        self._contents = np.zeros(0, f"S{width}")
        self._earliest = np.zeros(0, np.int64)

    def merge(self, contents: np.ndarray, min_doc_ids: np.ndarray) -> np.ndarray:
        """Merge a shard's sorted windows by binary search and return their minimum document IDs.

        Shards must be merged in ascending document ID order.
        """
        insert_idx = np.searchsorted(self._contents, contents)
        exists = insert_idx < len(self._contents)
        exists[exists] = self._contents[insert_idx[exists]] == contents[exists]
        min_doc_ids = min_doc_ids.copy()
        min_doc_ids[exists] = self._earliest[insert_idx[exists]]
        self._contents = np.insert(
            self._contents, insert_idx[~exists], contents[~exists]
        )
        self._earliest = np.insert(
            self._earliest, insert_idx[~exists], min_doc_ids[~exists]
        )
        return min_doc_ids
