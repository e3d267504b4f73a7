"""Tests for the index structures that each task builds over its shard or tile."""

import os
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.fm_index import FmIndex, WaveletTree
from candlemill.llm.set_join import SimilarityThreshold, Tile
from candlemill.llm.suffix_arrays import lcp_array, suffix_array
from candlemill.llm.texts import (
    PackedTexts,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)

quick_settings = settings(deadline=None, max_examples=150, database=None)
repetitive_bytes = st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"])).map(
    b"".join
)
symbols = st.lists(st.integers(1, 5), max_size=200)


@quick_settings
@given(repetitive_bytes, st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(data, limit):
    suffix_order = suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    suffixes = [data[i:] for i in suffix_order]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp_array(data, suffix_order, limit).tolist() == [
        min(n, limit) for n in lcp_lengths
    ]


def test_lcp_array_handles_long_repeated_spans():
    block = np.random.default_rng(1).integers(97, 100, 40_000, np.uint8).tobytes()
    data = block + b"a" * 3000 + block[500:]
    suffix_order = suffix_array(np.frombuffer(data, np.uint8))
    prefixes = [data[i : i + 50] for i in suffix_order]
    assert prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(data, suffix_order, 50).tolist() == expected


def test_suffix_array_handles_text_too_long_for_packed_keys():
    text = np.random.default_rng(2).integers(0, 3, (1 << 21) + 9)
    suffix_order = suffix_array(text)
    rank = np.append(np.argsort(suffix_order) + 1, 0)
    assert (np.diff(text[suffix_order] << 32 | rank[suffix_order + 1]) > 0).all()


@quick_settings
@given(symbols)
def test_wavelet_tree_returns_symbols_and_ranks(text):
    tree = WaveletTree(np.array(text, int), 6)
    positions = np.arange(len(text))
    actual_symbols, ranks = tree.symbol_and_rank(positions)
    assert actual_symbols.tolist() == text
    assert ranks.tolist() == [text[:i].count(text[i]) for i in positions]
    assert tree.rank(np.arange(6), np.full(6, len(text))).tolist() == list(
        map(text.count, range(6))
    )


@quick_settings
@given(
    symbols,
    st.lists(st.sampled_from([-1, 1, 2, 3]), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_backward_search_locates_every_occurrence(text, pattern, sample_rate):
    index = FmIndex(np.array(text, int), 6, sample_rate)
    rows = concat_ranges(
        *index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(rows)) == expected


@quick_settings
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 30), max_size=6), st.booleans()), min_size=1
    ),
    st.sampled_from([0.5, 0.8, 0.9, 1.0]),
    st.booleans(),
)
def test_tile_probe_target_pairs_match_brute_force(edits, threshold, is_self_join):
    token_sets = [set(range(5, 25)) ^ edit for edit, _ in edits]
    is_probe = np.array([on_probe_side or is_self_join for _, on_probe_side in edits])
    is_target = ~is_probe | is_self_join
    tokens = np.concatenate([sorted(token_set) for token_set in token_sets])
    tile = Tile(
        tokens,
        lengths_to_offsets([len(token_set) for token_set in token_sets]),
        SimilarityThreshold.of(threshold),
    )
    actual_pairs = [
        (probes[row], targets[column])
        for probes, targets, match_mask in tile.links(is_probe, is_target)
        for row, column in np.argwhere(match_mask)
    ]
    assert sorted(actual_pairs) == [
        (a, b)
        for a in np.flatnonzero(is_probe)
        for b in np.flatnonzero(is_target)
        if a != b
        and 10 * len(token_sets[a] & token_sets[b])
        >= round(10 * threshold) * len(token_sets[a] | token_sets[b])
    ]


@quick_settings
@given(st.lists(st.none() | st.text(" \n\0aAé\u00a0", max_size=30), min_size=1))
def test_words_respect_text_boundaries_and_hash_by_content(texts):
    words = PackedTexts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [re.findall("[^ \n]+", text or "") for text in texts]
    decoded = [word.decode() for word in words.spelled().to_pylist()]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert decoded == sum(expected, [])
    assert (
        len(set(decoded))
        == len(set(words.hashes()))
        == len(set(zip(decoded, words.hashes())))
    )


def test_slices_respect_size_limit_unless_single_text_exceeds_it():
    column = pa.array(["aa", None, "bb", "c" * 9, "d"])
    assert list(text_slices(column, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
