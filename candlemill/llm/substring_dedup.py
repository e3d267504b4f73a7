"""Exact substring deduplication across documents, using one suffix array per shard.

1. The corpus is split into shards. Each builds a suffix array and an LCP array to deduplicate
   locally, so even a very frequent passage is emitted only once per shard.
2. Merging every pair of shards would take quadratic time. Instead, the shards first exchange
   small anchors to find which windows may occur in other shards, and how to route them so that
   equal windows get the same address.
3. The passages at each address are split again into shards with suffix arrays, which are merged
   sequentially by binary search.

Hashes are used only for routing. Every removal is based on an exact byte comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from candlemill.llm import anchor_census
from candlemill.llm.frames import (
    DOCUMENT_KEY,
    left_join_as_struct,
    bytes_outside_spans,
    remove_spans,
    document_key,
    hint_shuffle_hash,
    select_keyed_texts,
    merge_spans,
    stage,
    stage_narrow,
)
from candlemill.llm.passages import MergedWindows, Shard, find_marked_runs
from candlemill.llm.texts import run_start_mask, groups, rebatch_by_bytes
from candlemill.operators.summing import Batches
from candlemill.session import get_shuffle_partitions
from candlemill.sources.scratch import (
    repartition_by_input_size,
    materialize_with_cleanup,
)

_SPANS_SCHEMA = "doc_id long, text_hash long, start long, end long"
_PASSAGES_SCHEMA = "doc_id long, text_hash long, offset long, text binary"
_SHARD_BYTES = 1 << 18
# Per-task memory budget: the anchors for this many bytes of text, or this many windows.
_TEXT_PER_CENSUS = 16 << 20
_WINDOWS_PER_BUCKET = 1 << 19


def find_repeated_spans(
    docs: DataFrame, width: int = 50, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Find UTF-8 byte spans covered by ``width``-byte windows that also occur under a smaller id.

    Returns the key and maximal ``spans`` of each document in ``docs (doc_id, text)`` that has any.
    Matches never cross document boundaries, and repeats within one document do not count. Texts
    that are null or shorter than ``width`` have no spans, and texts longer than a shard are split
    across several. Rows with the same id are not deduplicated against each other, and rows with a
    null id are excluded from matching. Other columns are ignored.
    """
    if not 8 <= width <= shard_bytes:
        raise ValueError(
            f"the width must be from 8 bytes to a whole shard, not {width}"
        )
    return materialize_with_cleanup(lambda: _find_spans(docs, width, shard_bytes))


def with_repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Add ``spans`` from :func:`find_repeated_spans` and the remaining bytes as ``kept``.

    Existing columns with these names are replaced. A null text yields an empty ``kept``.
    """
    joined, match_col = left_join_as_struct(
        docs, hint_shuffle_hash(find_repeated_spans(docs, width)), document_key()
    )
    joined = joined.withColumn(
        "spans", coalesce(col(match_col)["spans"], array())
    ).drop(match_col)
    remaining = array_join(bytes_outside_spans(col("text"), col("spans")), "")
    return joined.withColumn("kept", remaining.cast("binary"))


def remove_repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans`, preserving all columns.

    Multi-byte characters are never split. Documents left empty by the removal are dropped.
    """
    return remove_spans(docs, hint_shuffle_hash(find_repeated_spans(docs, width)))


def _find_spans(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    texts = select_keyed_texts(docs).filter(
        col("doc_id").isNotNull() & (octet_length("text") >= width)
    )
    full_texts = texts.withColumns(
        {"offset": lit(0).cast("long"), "text": texts.text.cast("binary")}
    )
    passages = _split_passages(full_texts, width, shard_bytes - width + 1)
    indexed = passages.select(*DOCUMENT_KEY, "offset", "text").mapInArrow(
        partial(_index_shards, width=width, shard_bytes=shard_bytes),
        f"n_bytes long, survivors binary, spans array<struct<{_SPANS_SCHEMA}>>",
    )
    indexed = stage(indexed.withColumn("shard", monotonically_increasing_id()))
    local_spans = indexed.select(inline("spans"))
    cross_shard_spans = _find_cross_shard_spans(
        _find_candidate_passages(indexed, width), width, shard_bytes
    )
    return repartition_by_input_size(
        merge_spans(local_spans.unionByName(cross_shard_spans)), *DOCUMENT_KEY
    )


def _split_passages(passages: DataFrame, width: int, max_windows: int) -> DataFrame:
    """Split passages into overlapping chunks of at most ``max_windows`` windows."""
    chunk_offsets = sequence(lit(0), length("text") - width, lit(max_windows))
    chunk_text = substring("text", col("skip") + 1, lit(max_windows + width - 1))
    chunks = passages.withColumn("skip", explode(chunk_offsets))
    return chunks.withColumns(
        {"offset": col("offset") + col("skip"), "text": chunk_text}
    ).drop("skip")


def _index_shards(batches: Batches, width: int, shard_bytes: int) -> Batches:
    """Yield one row per shard with its local duplicate spans and its remaining passages."""
    for passages in rebatch_by_bytes(batches, shard_bytes):
        shard = Shard(passages, width)
        windows = shard.sorted_windows(repeated_only=True)
        is_repeated = shard.mark(windows.later_than(windows.earliest()))
        spans = shard.spans(find_marked_runs(is_repeated)).to_struct_array()
        yield pa.record_batch(
            {
                "n_bytes": [len(shard.texts.data)],
                "survivors": [
                    _serialize_passages(
                        shard.excerpts(find_marked_runs(shard.is_window & ~is_repeated))
                    )
                ],
                "spans": pa.ListArray.from_arrays([0, len(spans)], spans),
            }
        )


def _serialize_passages(passages: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, passages.schema, options=options) as writer:
        writer.write_batch(passages)
    return sink.getvalue().to_pybytes()


def _deserialize_shard(serialized: pa.Scalar, width: int) -> Shard:
    return Shard(pa.ipc.open_stream(serialized.as_buffer()).read_next_batch(), width)


def _find_candidate_passages(indexed: DataFrame, width: int) -> DataFrame:
    """Return passages covering all remaining cross-shard duplicates, each with its ``address``."""
    n_bytes = indexed.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = get_shuffle_partitions(indexed.sparkSession)
    n_buckets = max(n_partitions, n_bytes // _TEXT_PER_CENSUS)

    def emit_anchors(batches: Batches) -> Batches:
        for batch in batches:
            for shard_id, serialized in zip(batch["shard"], batch["survivors"]):
                _, hashes = _deserialize_shard(serialized, width).anchored_runs()
                yield anchor_census.build_anchor_batch(
                    shard_id, anchor_census.hashes_to_anchors(hashes, n_buckets)
                )

    def extract_candidates(batches: Batches) -> Batches:
        for batch in batches:
            for serialized, replies in zip(batch["survivors"], batch["replies"]):
                shard = _deserialize_shard(serialized, width)
                runs, hashes = shard.anchored_runs()
                anchors = anchor_census.hashes_to_anchors(hashes, n_buckets)
                shared, addresses = anchor_census.lookup_shared_anchors(
                    anchors, replies.values
                )
                starts, ends = runs[:, shared]
                # Merge adjacent runs with the same address so they are shuffled as one passage.
                is_passage_start = run_start_mask(addresses) | (
                    starts != np.roll(ends, 1)
                )
                merged_runs = np.stack(
                    (starts[is_passage_start], ends[np.roll(is_passage_start, -1)])
                )
                yield shard.excerpts(merged_runs).append_column(
                    "address", addresses[is_passage_start]
                )

    deduped_shards = indexed.select("shard", "survivors")
    shared_anchors = (
        deduped_shards.mapInArrow(emit_anchors, anchor_census.SHARD_ANCHORS_SCHEMA)
        .repartitionById(n_partitions, (col("bucket") % n_partitions).cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(anchor_census.reply, anchor_census.SHARED_ANCHORS_SCHEMA)
        .groupBy("shard")
        .agg(flatten(collect_list("replies")).alias("replies"))
    )
    candidate_shards = deduped_shards.join(
        stage_narrow(shared_anchors, "shard"), "shard"
    )
    return stage(
        candidate_shards.mapInArrow(
            extract_candidates, f"{_PASSAGES_SCHEMA}, address long"
        )
    )


def _find_cross_shard_spans(
    passages: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Find the spans in candidate passages that duplicate an earlier document.

    Each home shard address gets its own bucket, and common anchors are hashed into evenly sized
    buckets. An anchor with more windows than two full buckets is a hot key, which is handled
    separately so that it does not land on a single task.
    """
    is_common = col("address") < 0
    n_windows = F.sum(length("text") - width + 1).alias("n_windows")
    window_counts = stage_narrow(
        passages.filter(is_common).groupBy("address").agg(n_windows), "address"
    )
    total_windows = window_counts.agg(F.sum("n_windows")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(passages.sparkSession),
        total_windows // _WINDOWS_PER_BUCKET,
    )
    hot_keys = stage(window_counts.filter(col("n_windows") > 2 * _WINDOWS_PER_BUCKET))
    shared_bucket = -1 - pmod(xxhash64("address"), lit(n_buckets))
    bucket = when(is_common, shared_bucket).otherwise(col("address"))
    regular = passages.join(hot_keys, "address", "left_anti").withColumn(
        "bucket", bucket
    )
    skewed = passages.join(hot_keys, "address", "left_semi")
    return _merge_shards(regular, width, shard_bytes).union(
        _settle_floods(skewed, width)
    )


def _merge_shards(passages: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    def merge_partition(batches: Batches) -> Batches:
        for bucket in groups(batches, "bucket"):
            merged = MergedWindows(width)
            for batch in rebatch_by_bytes(bucket, shard_bytes):
                shard = Shard(batch, width)
                windows = shard.sorted_windows(repeated_only=False)
                contents = shard.contents(windows.starts[windows.firsts])
                earliest = merged.merge(contents, windows.earliest())
                yield shard.spans(
                    find_marked_runs(shard.mark(windows.later_than(earliest)))
                )

    n_partitions = get_shuffle_partitions(passages.sparkSession)
    # Shared buckets are evenly sized, so assign them to partitions round-robin.
    partition_key = when(col("bucket") < 0, col("bucket")).otherwise(xxhash64("bucket"))
    return (
        passages.select(*DOCUMENT_KEY, "offset", "text", "bucket")
        .repartitionById(
            n_partitions, pmod(partition_key, lit(n_partitions)).cast("int")
        )
        .sortWithinPartitions("bucket", "doc_id")
        .mapInArrow(merge_partition, _SPANS_SCHEMA)
    )


def _settle_floods(passages: DataFrame, width: int) -> DataFrame:
    """Find duplicate hot-key windows with a partial aggregate and a join Spark splits if skewed."""
    windows = _split_passages(passages, width, 1)
    earliest = stage(windows.groupBy("text").agg(F.min("doc_id").alias("earliest")))
    duplicates = windows.join(hint_shuffle_hash(earliest), "text").filter(
        col("doc_id") > col("earliest")
    )
    start = col("offset")
    return duplicates.select(
        *DOCUMENT_KEY, start.alias("start"), (start + width).alias("end")
    )
