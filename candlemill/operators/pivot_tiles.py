"""Build tiles for an exact vector similarity join with pivot-based pruning.

Vectors clustered around a pivot form a cell. A pair of cells is pruned if the angle between their
pivots exceeds the sum of both radii and the threshold angle. Vectors outside any large cluster go
into a fallback cell that is compared with every cell, so data without tight clusters gets a full
pairwise comparison.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from candlemill.operators.summing import Batches
from candlemill.operators.vectors import (
    collect_distinct_days,
    split_batches,
    to_normalized_rows,
)
from candlemill.sources.scratch import materialize

_MAX_PIVOTS = 256
_UNASSIGNED_CELL = -1
# Allows for floating-point error in arccos for inputs near 1.
_ANGLE_TOLERANCE = 1e-6


def build_pivot_tiles(
    vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Replicate packed vectors so that each candidate pair in a sector is compared exactly once.

    Each row has its own ``block``, plus the ``low_block`` and ``high_block`` identifying its tile.
    """
    days = collect_distinct_days(vectors)
    pivots = _choose_pivots(vectors, days, threshold)

    def assign_pivots_and_pack(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            matrix = to_normalized_rows(chunk, days)
            cosines = matrix @ pivots.T
            max_cosine = cosines.max(axis=1).clip(-1, 1)
            pivot_ids = np.where(
                max_cosine >= threshold, cosines.argmax(axis=1), _UNASSIGNED_CELL
            )
            new_cols = [
                pivot_ids,
                np.arccos(max_cosine),
                [row.tobytes() for row in matrix],
            ]
            names = ["ticker", "sector", "pivot", "angle", "vector"]
            yield pa.record_batch([chunk["ticker"], chunk["sector"], *new_cols], names)

    schema = "ticker string, sector string, pivot long, angle double, vector binary"
    packed_df = materialize(vectors.mapInArrow(assign_pivots_and_pack, schema))
    # For a cell much smaller than a block, the replication cost outweighs the pruning benefit.
    cell = when(2 * count("*") >= block_size, col("pivot")).otherwise(_UNASSIGNED_CELL)
    clusters = packed_df.groupBy("sector", "pivot").agg(
        cell.alias("cell"), count("*").alias("size"), F.max("angle").alias("radius")
    )
    candidates = _find_candidate_blocks(clusters, pivots, threshold, block_size)
    block_map = materialize(
        clusters.select("sector", "pivot", "cell").join(candidates, ["sector", "cell"])
    )
    block = _block_id(col("cell"), pmod(xxhash64("ticker"), "n_blocks"))
    replicated_df = packed_df.join(block_map, ["sector", "pivot"]).select(
        "ticker",
        "sector",
        "vector",
        block.alias("block"),
        explode("meets").alias("other"),
    )
    tile = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return replicated_df.withColumns(tile).drop("other")


def unpack(tile: pa.Table) -> np.ndarray:
    """Deserialize the packed vectors into a matrix with one unit vector per row."""
    return np.frombuffer(b"".join(tile["vector"].to_pylist())).reshape(
        tile.num_rows, -1
    )


def _choose_pivots(
    vectors: DataFrame, days: np.ndarray, threshold: float
) -> np.ndarray:
    """Sample mutually dissimilar vectors as pivots. The choice affects only performance."""
    sample = to_normalized_rows(
        vectors.orderBy(xxhash64("ticker")).limit(_MAX_PIVOTS).toArrow(), days
    )
    return sample[~np.tril(sample @ sample.T >= threshold, -1).any(axis=1)]


def _block_id(cell: Column, block_index: Column) -> Column:
    return shiftleft(cell, 32) + block_index


def _find_candidate_blocks(
    clusters: DataFrame, pivots: np.ndarray, threshold: float, block_size: int
) -> DataFrame:
    """Return the block count and the candidate blocks (``meets``) for each sector and cell."""
    cells = clusters.groupBy("sector", "cell").agg(
        ceil(F.sum("size") / block_size).alias("n_blocks"),
        F.max("radius").alias("radius"),
    )
    left_ids, right_ids = np.indices((len(pivots), len(pivots))).reshape(2, -1)
    angles = np.arccos((pivots @ pivots.T).clip(-1, 1)).ravel()
    pivot_angles = pa.table({"cell": left_ids, "other": right_ids, "apart": angles})
    min_angle = col("apart") - col("radius") - col("other_radius")
    blocks = sequence(
        *(_block_id(col("other"), n) for n in (lit(0), col("other_blocks") - 1))
    )
    return (
        cells.join(
            cells.toDF("sector", "other", "other_blocks", "other_radius"), "sector"
        )
        .join(
            broadcast(clusters.sparkSession.createDataFrame(pivot_angles)),
            ["cell", "other"],
            "left",
        )
        .filter(
            min_angle.isNull() | (min_angle <= math.acos(threshold) + _ANGLE_TOLERANCE)
        )
        .groupBy("sector", "cell", "n_blocks")
        .agg(flatten(collect_list(blocks)).alias("meets"))
    )
