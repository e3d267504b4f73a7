"""Distributed element-wise summation of per-partition NumPy arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

_SLICE_LENGTH = 1024
_SLICE_SCHEMA = "slice long, numbers binary"


def sum_over_partitions(
    df: DataFrame, partial_sum: Callable[[Batches], np.ndarray], *shape: int
) -> np.ndarray:
    """Apply ``partial_sum`` to each partition and sum the resulting arrays of the given ``shape``.

    The arrays are summed slice by slice on the executors, so the driver collects only the total.
    """
    size = int(np.prod(shape))
    padded_shape = (-(-size // _SLICE_LENGTH), _SLICE_LENGTH)

    def emit_partial_slices(batches: Batches) -> Batches:
        slices = np.zeros(padded_shape)
        slices.ravel()[:size] = np.ravel(partial_sum(batches))
        yield _to_record_batch(
            {slice_id: values for slice_id, values in enumerate(slices) if values.any()}
        )

    total = np.zeros(padded_shape)
    partial_slices = df.mapInArrow(emit_partial_slices, _SLICE_SCHEMA).repartition(
        "slice"
    )
    for slice_id, slice_bytes in partial_slices.mapInArrow(
        _sum_slices, _SLICE_SCHEMA
    ).collect():
        total[slice_id] = np.frombuffer(slice_bytes)
    return total.ravel()[:size].reshape(shape)


def _sum_slices(batches: Batches) -> Batches:
    totals = {}
    for batch in batches:
        for slice_id, slice_bytes in zip(batch["slice"].to_pylist(), batch["numbers"]):
            totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                slice_bytes.as_buffer()
            )
    yield _to_record_batch(totals)


def _to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    serialized = pa.array([values.tobytes() for values in slices.values()], pa.binary())
    return pa.record_batch(
        {"slice": pa.array(slices.keys(), pa.int64()), "numbers": serialized}
    )
