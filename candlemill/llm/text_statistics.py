"""Language-independent text statistics used as features by the quality classifier."""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from candlemill.llm.texts import (
    GOLDEN_RATIO_64,
    PackedTexts,
    WordSpans,
    lengths_to_offsets,
    run_start_mask,
    distinct_per_segment,
    offsets_to_segment_ids,
    text_slices,
)

_SENTENCE_MARKS = ".,!?"
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,",
    b"!?",
    punctuation.encode().translate(None, _SENTENCE_MARKS.encode()),
    b"\n",
)
N_STATISTICS = len(_BYTE_CLASSES) + 7


def compute_statistics(texts: PackedTexts) -> np.ndarray:
    """Return one row per text with byte class fractions, length features and repetition ratios."""
    words, lines = texts.words(), texts.words(b"\n")
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.bounds)
    word_lengths = words.ends - words.starts
    bigram_hashes = (
        np.roll(hashes, 1) * ~run_start_mask(text_ids) * GOLDEN_RATIO_64 + hashes
    )

    def duplicate_ratio(values: np.ndarray, spans: WordSpans) -> np.ndarray:
        n_distinct = np.diff(distinct_per_segment(values.copy(), spans.bounds)[1])
        return (spans.counts - n_distinct) / np.maximum(spans.counts, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.bounds]) / np.maximum(
            words.counts, 1
        )

    bins = offsets_to_segment_ids(texts.bounds) << 8 | np.frombuffer(
        texts.data, np.uint8
    )
    histograms = np.bincount(bins, minlength=256 * len(texts)).reshape(-1, 256)
    byte_fractions = histograms / np.maximum(texts.lengths, 1)[:, None]
    return np.column_stack(
        [
            *(
                byte_fractions[:, list(byte_class)].sum(axis=1)
                for byte_class in _BYTE_CLASSES
            ),
            np.log1p(words.counts),
            np.log1p(mean_per_word(word_lengths)),
            mean_per_word(word_lengths <= 3),
            mean_per_word(~run_start_mask(hashes, text_ids)),
            duplicate_ratio(hashes, words),
            duplicate_ratio(bigram_hashes, words),
            duplicate_ratio(lines.hashes(), lines),
        ]
    )


def compute_column_statistics(column: pa.Array) -> np.ndarray:
    """Run :func:`compute_statistics` in chunks on a column of any size. Nulls yield all zeros."""
    chunks = [
        compute_statistics(PackedTexts.of(column[rows])) for rows in text_slices(column)
    ]
    return np.concatenate([np.zeros((0, N_STATISTICS)), *chunks])


def text_statistics(text: Column) -> Column:
    """Return an array column with the :func:`compute_statistics` features of each text."""

    def as_lists(column: pa.Array) -> pa.Array:
        values = compute_column_statistics(column).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1) * N_STATISTICS, values
        )

    return arrow_udf(as_lists, "array<double>")(text)
