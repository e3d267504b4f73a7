"""Per-ticker return vectors with one dimension per calendar day."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    size,
    struct,
    unix_date,
)

from candlemill.functions.numeric import clip
from candlemill.operators.returns import daily_returns

# Vectors converted to a dense matrix at a time: about 20 MB for ten years of daily data.
_CHUNK_ROWS = 1024


def build_return_vectors(
    bars: DataFrame, min_returns: int = 200, max_abs_return: float = 0.2
) -> DataFrame:
    """Build a sparse vector of ``(day, value)`` entries for each ticker.

    Tickers with fewer than ``min_returns`` returns or only zero returns are dropped. Returns are
    clipped to ``max_abs_return`` so that a single price-unit error cannot dominate the direction.
    """
    clipped_return = clip(col("log_return"), max_abs_return)
    entry = struct(unix_date("date").alias("day"), clipped_return.alias("value"))
    return (
        daily_returns(bars)
        .groupBy("ticker")
        .agg(
            collect_list(entry).alias("entries"),
            bool_or(clipped_return != 0).alias("moves"),
        )
        .filter(col("moves") & (size("entries") >= min_returns))
        .drop("moves")
    )


def collect_distinct_days(vectors: DataFrame) -> np.ndarray:
    """Collect the sorted distinct days across all vectors. The date range bounds the result size."""
    days = vectors.select(explode("entries.day")).distinct()
    return np.sort([day for (day,) in days.collect()])


def to_normalized_matrix(
    vectors: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a dense matrix of L2-normalized rows, and the day for each column."""
    entries = pc.list_flatten(vectors["entries"])
    days, col_indices = np.unique(
        pc.struct_field(entries, "day").to_numpy(), return_inverse=True
    )
    lengths = pc.list_value_length(vectors["entries"]).to_numpy()
    row_indices = np.repeat(np.arange(vectors.num_rows), lengths)
    matrix = np.zeros((vectors.num_rows, len(days)))
    matrix[row_indices, col_indices] = pc.struct_field(entries, "value").to_numpy()
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), days


def to_normalized_rows(
    vectors: pa.Table | pa.RecordBatch, days: np.ndarray
) -> np.ndarray:
    """Return L2-normalized rows aligned to ``days``, which must include all the vectors' days."""
    matrix, vector_days = to_normalized_matrix(vectors)
    aligned = np.zeros((len(matrix), len(days)))
    aligned[:, np.searchsorted(days, vector_days)] = matrix
    return aligned


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of complete series into chunks small enough to convert to dense matrices."""
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            yield batch.slice(start, _CHUNK_ROWS)
