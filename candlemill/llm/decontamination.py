"""Detect and remove benchmark contamination using an FM-index of each training shard.

Each corpus shard is indexed in the task that reads it, and the benchmark is broadcast in blocks of
bounded size. Words are runs of digits, letters and non-ASCII characters, compared after ASCII
lowercasing. Matching is exact: it compares the words themselves rather than their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from candlemill.llm.fm_index import FmIndex
from candlemill.llm.frames import (
    DOCUMENT_KEY,
    left_join_as_struct,
    total_span_length,
    remove_spans,
    select_keyed_texts,
    merge_spans,
    stage,
    stage_narrow,
)
from candlemill.llm.texts import (
    PackedTexts,
    offsets_to_segment_ids,
    concat_ranges,
    rebatch_by_bytes,
)
from candlemill.operators.keys import union_all
from candlemill.operators.summing import Batches

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Symbol 0 terminates the shard and symbol 1 each document, so matches cannot span documents.
_DOCUMENT_END_ID = 1
_FIRST_WORD_ID = 2
_MATCHES_SCHEMA = (
    "doc_id long, text_hash long, n_words long, item_ids array<string>, "
    "spans array<struct<start: long, end: long, start_byte: long, end_byte: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find the overlap of each row of ``docs (doc_id, text)`` with ``benchmark (item_id, text)``.

    A phrase is ``window`` consecutive words of an item, or all words of a shorter item. Returns the
    document key, ``n_words``, ``n_hit`` (the number of words covered by a matching phrase),
    ``item_ids`` (distinct, as sorted strings) and ``spans`` (merged matches, as UTF-8 byte ranges).

    Null and empty texts have no words and never match. Items may be duplicated or share an id; an
    item with a null id still matches but is omitted from ``item_ids``. Duplicate documents each get
    an output row. Other columns are ignored. A document larger than ``shard_bytes`` gets its own
    shard. The benchmark is broadcast ``block_bytes`` at a time, with one corpus scan per block.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    texts = select_keyed_texts(docs)
    block_matches = [
        _find_matches(texts, items, window, shard_bytes)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    matches = union_all(block_matches).filter(size("spans") > 0)
    byte_range = struct(
        F.min("start_byte").alias("start"), F.max("end_byte").alias("end")
    )
    spans = merge_spans(
        matches.select(*DOCUMENT_KEY, inline("spans")), byte_range.alias("bytes")
    )
    matched_items = (
        matches.select(*DOCUMENT_KEY, explode("item_ids").alias("item_id"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    join_keys = {name: col(name) for name in DOCUMENT_KEY}
    joined, spans_col = left_join_as_struct(
        block_matches[0].select(*DOCUMENT_KEY, "n_words"), spans, join_keys
    )
    joined, items_col = left_join_as_struct(joined, matched_items, join_keys)
    return joined.select(
        *DOCUMENT_KEY,
        "n_words",
        coalesce(total_span_length(col(spans_col)["spans"]), lit(0)).alias("n_hit"),
        coalesce(col(items_col)["item_ids"], array()).alias("item_ids"),
        coalesce(col(spans_col)["spans"]["bytes"], array()).alias("spans"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Remove passages that match benchmark items, preserving all document columns.

    Documents left blank are dropped. See :func:`find_contamination` for the matching rules.
    """
    contaminated = find_contamination(docs, benchmark, window).filter(col("n_hit") > 0)
    spans = contaminated.select(*DOCUMENT_KEY, "spans").distinct()
    return remove_spans(docs, stage_narrow(spans, *DOCUMENT_KEY))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield the distinct items in one or more blocks, flushing each on reaching ``block_bytes``."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    block, n_bytes = [], 0
    for item_id, text in items.distinct().toLocalIterator():
        if n_bytes >= block_bytes:
            yield block
            block, n_bytes = [], 0
        block.append((item_id, text))
        n_bytes += len(text.encode()) + len(item_id or "")
    yield block


def _find_matches(
    texts: DataFrame, items: list[tuple[str | None, str]], window: int, shard_bytes: int
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_shards(batches: Batches) -> Batches:
        phrases = _PhraseIndex.of(broadcast_items.value, window)
        return (
            _search_shard(shard, phrases)
            for shard in rebatch_by_bytes(batches, shard_bytes)
        )

    matches = stage(texts.mapInArrow(search_shards, _MATCHES_SCHEMA))
    broadcast_items.unpersist()
    return matches


@dataclass(frozen=True)
class _PhraseIndex:
    """The word n-grams of a benchmark block, stored as ranges of dictionary-encoded words."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: list[tuple[str | None, str]], window: int) -> _PhraseIndex:
        ids, texts = (
            pa.array([item[field] for item in items], pa.string()) for field in (0, 1)
        )
        words = PackedTexts.of(texts).lowered().words(_SEPARATORS)
        encoded = words.spelled().dictionary_encode()
        lengths = np.minimum(words.counts, window)
        n_windows = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_idx = np.repeat(np.arange(len(items)), n_windows)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            lengths[item_idx],
            item_idx,
            ids,
        )


def _search_shard(shard: pa.RecordBatch, phrases: _PhraseIndex) -> pa.RecordBatch:
    texts = PackedTexts.of(shard["text"])
    words = texts.lowered().words(_SEPARATORS)
    encoded = words.spelled().dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD_ID, words.bounds[1:], _DOCUMENT_END_ID
    )
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    position_to_doc = offsets_to_segment_ids(doc_offsets)
    index = FmIndex(symbols, len(encoded.dictionary) + _FIRST_WORD_ID)

    vocab_to_symbol = pc.add(
        pc.index_in(phrases.vocabulary, encoded.dictionary), _FIRST_WORD_ID
    )
    query_symbols = vocab_to_symbol.fill_null(-1).to_numpy()[phrases.words]
    first_rows, counts = index.search(query_symbols, phrases.starts, phrases.lengths)

    # Deduplicate matches so that a phrase shared by many items is located only once.
    matched_phrases = np.flatnonzero(counts)
    matches = np.stack((first_rows, counts, phrases.lengths))[:, matched_phrases]
    (first_rows, counts, lengths), phrase_to_match = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = index.locate(concat_ranges(first_rows, counts))
    match_idx = np.repeat(np.arange(len(counts)), counts)

    match_mask = np.zeros(len(symbols), np.int8)
    match_mask[concat_ranges(positions, lengths[match_idx])] = 1
    starts, ends = np.flatnonzero(np.diff(match_mask, prepend=0)).reshape(-1, 2).T
    doc_idx = position_to_doc[starts]
    spans = {
        "start": starts - doc_offsets[doc_idx],
        "end": ends - doc_offsets[doc_idx],
        "start_byte": words.starts[starts - doc_idx] - texts.bounds[doc_idx],
        "end_byte": words.ends[ends - doc_idx - 1] - texts.bounds[doc_idx],
    }
    doc_matches = pa.table({"match": match_idx, "doc": position_to_doc[positions]})
    item_matches = pa.table(
        {"match": phrase_to_match.ravel(), "item": phrases.items[matched_phrases]}
    )
    doc_items = _drop_duplicates(doc_matches).join(
        _drop_duplicates(item_matches), "match", use_threads=False
    )
    doc_items = _drop_duplicates(doc_items.select(["doc", "item"])).sort_by("doc")

    def group_by_document(doc_idx: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(shard) + 1)), values
        )

    item_ids = phrases.item_ids.take(doc_items["item"].to_numpy())
    return pa.record_batch(
        {
            **{name: shard[name] for name in DOCUMENT_KEY},
            "n_words": words.counts,
            "item_ids": group_by_document(doc_items["doc"].to_numpy(), item_ids),
            "spans": group_by_document(
                doc_idx, pa.record_batch(spans).to_struct_array()
            ),
        }
    )


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
