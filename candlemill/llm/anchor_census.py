"""Find anchors shared between shards and assign each an address, the shuffle key for its windows.

An anchor found in only a few shards uses the lowest of their shard IDs as its address. Anchors in
a duplicated passage mostly get the same address, so the passage is shuffled as a unit, and a shard
receives a bounded multiple of its own size. A frequent anchor, found in many shards, gets its own
negative address, so that common text does not cause skew.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.texts import run_start_mask, groups
from candlemill.operators.summing import Batches

SHARD_ANCHORS_SCHEMA = "bucket long, marks array<int>, shard long"
SHARED_ANCHORS_SCHEMA = "shard long, replies array<struct<anchor: long, address: long>>"

_FEW_SHARDS = 128
_ANCHORS_AT_ONCE = 1 << 20
# Sentinel shard ID that replaces all shards for which a frequent anchor was already emitted.
_ANSWERED = -1


def hashes_to_anchors(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Reduce hashes to a bucket and a 32-bit fingerprint. Collisions only shuffle extra passages."""
    return (hashes % np.uint64(n_buckets << 32)).astype(np.int64)


def build_anchor_batch(shard: pa.Scalar, anchors: np.ndarray) -> pa.RecordBatch:
    """Deduplicate a shard's anchors and return one list of fingerprints (``marks``) per bucket."""
    anchors = np.sort(anchors)
    anchors = anchors[run_start_mask(anchors)]
    batch = _collect_lists_by_key(
        "bucket", anchors >> 32, "marks", pa.array(anchors.astype(np.int32))
    )
    return batch.append_column("shard", pa.repeat(shard, len(batch)))


def reply(announcements: Batches) -> Batches:
    """Yield the addresses of each shard's shared anchors, from anchor batches sorted by bucket.

    Frequent anchors are emitted incrementally, so no anchor accumulates a long list of shards.
    """
    for bucket_batches in groups(announcements, "bucket"):
        anchors = shards = np.zeros(0, np.int64)
        for batch in _gathered(bucket_batches):
            fingerprints = batch["marks"]
            bucket_id = batch["bucket"].to_numpy()[0]
            new_anchors = bucket_id << 32 | fingerprints.flatten().to_numpy().view(
                np.uint32
            )
            new_shards = np.repeat(
                batch["shard"].to_numpy(), fingerprints.value_lengths().to_numpy()
            )
            anchors = np.append(anchors, new_anchors)
            shards = np.append(shards, new_shards)
            order = np.argsort(anchors)
            anchors, shards = anchors[order], shards[order]
            n_shards, min_shards = _shard_stats_per_anchor(anchors, shards)
            is_frequent = (n_shards > _FEW_SHARDS) | (min_shards == _ANSWERED)
            yield _build_shared_anchor_batch(
                is_frequent & (shards != _ANSWERED), shards, anchors, -1 - anchors
            )
            shards[is_frequent] = _ANSWERED
            keep_mask = ~is_frequent | run_start_mask(anchors)
            anchors = anchors[keep_mask]
            shards = shards[keep_mask]
        n_shards, min_shards = _shard_stats_per_anchor(anchors, shards)
        yield _build_shared_anchor_batch(n_shards > 1, shards, anchors, min_shards)


def lookup_shared_anchors(
    anchors: np.ndarray, shared_anchors: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of which of a shard's anchors are shared, and the addresses of those anchors."""
    indices = pc.index_in(anchors, shared_anchors.field("anchor"))
    addresses = shared_anchors.field("address").take(indices.drop_null())
    return indices.is_valid().to_numpy(zero_copy_only=False), addresses.to_numpy()


def _shard_stats_per_anchor(
    anchors: np.ndarray, shards: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard count and minimum shard ID for each element of the sorted ``anchors``."""
    run_starts = np.flatnonzero(run_start_mask(anchors))
    counts = np.diff(run_starts, append=len(anchors))
    return np.repeat(counts, counts), np.repeat(
        np.minimum.reduceat(shards, run_starts), counts
    )


def _build_shared_anchor_batch(
    mask: np.ndarray, shards: np.ndarray, anchors: np.ndarray, addresses: np.ndarray
) -> pa.RecordBatch:
    indices = np.flatnonzero(mask)
    indices = indices[np.argsort(shards[indices])]
    shared_anchors = pa.StructArray.from_arrays(
        [anchors[indices], addresses[indices]], ["anchor", "address"]
    )
    return _collect_lists_by_key("shard", shards[indices], "replies", shared_anchors)


def _collect_lists_by_key(
    key: str, keys: np.ndarray, name: str, values: pa.Array
) -> pa.RecordBatch:
    """Return one row per run of equal keys, with its values collected into a list."""
    run_starts = np.flatnonzero(run_start_mask(keys))
    lists = pa.ListArray.from_arrays(np.append(run_starts, len(keys)), values)
    return pa.record_batch({key: keys[run_starts], name: lists})


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into larger ones of about ``_ANCHORS_AT_ONCE`` anchors."""
    buffer, n_anchors = [], 0
    for batch in batches:
        buffer.append(batch)
        n_anchors += len(batch["marks"].flatten())
        if n_anchors >= _ANCHORS_AT_ONCE:
            yield pa.concat_batches(buffer)
            buffer, n_anchors = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
