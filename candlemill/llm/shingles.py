"""Convert documents to word shingle sets, sorted in a global order with rare shingles first."""

import numpy as np
from pyspark.sql import DataFrame

from candlemill.llm.texts import (
    GOLDEN_RATIO_64,
    PackedTexts,
    lengths_to_offsets,
    distinct_per_segment,
    concat_ranges,
    mix64,
    rebatch_by_bytes,
)
from candlemill.operators.summing import Batches, sum_over_partitions

# A token is a positive 64-bit integer. From high to low bits it packs the shingle's frequency level
# (3 bits), inverted length (6 bits) and hash, so sorting tokens puts the rarest first.
_HASH_BITS = 54
_LEVEL_SHIFT = 60
_LONGEST = 63
_MAX_LEVEL = 7
_N_BUCKETS = 1 << 20


def shingle_sets(
    texts: PackedTexts, n_words: int, frequency_levels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingle tokens of each text and the per-text offsets.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``n_words`` words yields a single shingle, or none if it has no words. ``frequency_levels`` is
    the output of :func:`build_frequency_sketch`.
    """
    words = texts.lowered().words()
    # Pad each text with zeros so that shingles do not cross text boundaries.
    text_starts = words.bounds[:-1] + (n_words - 1) * np.arange(len(texts))
    word_idx = concat_ranges(text_starts, words.counts)
    word_hashes = np.zeros(len(word_idx) + (n_words - 1) * len(texts), np.uint64)
    word_lengths = np.zeros(len(word_hashes), np.int64)
    word_hashes[word_idx], word_lengths[word_idx] = (
        words.hashes(),
        words.ends - words.starts,
    )

    shingle_counts = np.maximum(words.counts - n_words + 1, words.counts > 0)
    shingle_starts = concat_ranges(text_starts, shingle_counts)
    hashes = word_hashes[shingle_starts]
    lengths = word_lengths[shingle_starts]
    for offset in range(1, n_words):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset:][shingle_starts]
        lengths += word_lengths[offset:][shingle_starts]
    tokens = (mix64(hashes) >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    tokens |= np.maximum(_LONGEST - lengths, 0) << _HASH_BITS
    if frequency_levels is not None:
        tokens |= (
            frequency_levels[tokens & (_N_BUCKETS - 1)].astype(np.int64) << _LEVEL_SHIFT
        )
    return distinct_per_segment(tokens, lengths_to_offsets(shingle_counts))


def is_rare(tokens: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the tokens at the lowest frequency level."""
    return tokens >> _LEVEL_SHIFT == 0


def build_frequency_sketch(docs: DataFrame, n_words: int) -> np.ndarray:
    """Build a fixed-size sketch that maps shingle hashes to document frequency levels.

    All shingles are counted into hash buckets. Level 0 means a bucket's count is not significantly
    above the median, and each higher level represents four times the excess. The shingle order does
    not affect the join result, but ordering by frequency keeps boilerplate from generating
    candidate pairs of unrelated documents.
    """

    def count_shingles(batches: Batches) -> np.ndarray:
        bucket_counts = np.zeros(_N_BUCKETS, np.int64)
        for batch in rebatch_by_bytes(batches):
            np.add.at(
                bucket_counts,
                shingle_sets(PackedTexts.of(batch["text"]), n_words)[0]
                & (_N_BUCKETS - 1),
                1,
            )
        return bucket_counts

    bucket_counts = sum_over_partitions(docs.select("text"), count_shingles, _N_BUCKETS)
    median_count = np.median(bucket_counts)
    excess = np.maximum(
        (bucket_counts - median_count) / (3 * np.sqrt(median_count + 1)), 1
    )
    return np.minimum(np.ceil(np.log2(excess) / 2), _MAX_LEVEL).astype(np.uint8)
