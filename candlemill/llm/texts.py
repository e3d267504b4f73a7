"""Text batches packed into a contiguous byte buffer for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
# Bytes of text processed at once, sized so that the derived arrays mostly fit in the CPU cache.
SLICE_BYTES = 1 << 20
# An odd constant with evenly spread bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on all input bits."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values and their offsets. Reorders ``values``."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.append(run_start_mask(values), False)
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class PackedTexts:
    """Concatenated UTF-8 texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> PackedTexts:
        """Pack a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lowered(self) -> PackedTexts:
        """Lowercase ASCII letters, preserving byte offsets."""
        return PackedTexts(self.data.lower(), self.bounds)

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_set``."""
        return np.frombuffer(
            self.data.translate(bytes(b in byte_set for b in range(256))), bool
        )

    def words(self, separators: bytes = WHITESPACE) -> WordSpans:
        """Split each text into maximal runs of bytes that are not in ``separators``."""
        in_word = ~self.among(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordSpans(
            self.data, in_word, starts, ends, np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class WordSpans:
    """Words as byte ranges of ``data``. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.inside]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        n_chunks = (self.ends - self.starts + 7) // 8
        chunk_starts = np.repeat(self.starts, n_chunks) + 8 * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        remaining = (np.repeat(self.ends, n_chunks) - chunk_starts).astype(np.uint64)
        chunks = sliding_uint64(self.data)[chunk_starts] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return np.add.reduceat(
            mix64(mix64(chunks) + remaining), lengths_to_offsets(n_chunks)[:-1]
        )


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized row gets its own slice."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        limit = max_bytes + (ends[start - 1] if start else 0)
        end = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, end)
        start = end


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows]


def groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one iterator of batches per key value. The input must be sorted by the integer key."""

    def split_by_key() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in key_cols]
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(*columns)), len(batch)]
            ):
                yield tuple(column[start] for column in columns), batch[start:end]

    for _, group in groupby(split_by_key(), lambda item: item[0]):
        yield (batch for _, batch in group)
