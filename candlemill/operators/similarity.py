"""Cosine similarity search over ticker return vectors.

Pairs are never generated by a join. Candidate vectors are grouped into tiles of bounded size and
compared by matrix multiplication, and each task emits only the matches.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from candlemill.operators.feed import with_mapped_sector
from candlemill.operators.graphs import connected_components
from candlemill.operators.pivot_tiles import build_pivot_tiles, unpack
from candlemill.operators.vectors import split_batches, to_normalized_matrix
from candlemill.sources.scratch import materialize

# Tickers per block. A two-block tile and its dot products take about 100 MB.
BLOCK_SIZE = 2048
_TILE_KEY = ["low_block", "high_block"]
_SIGNATURE_BITS = 1024


def _build_tiles(
    df: DataFrame, group_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Replicate rows into two-block tiles so that each pair in a group is compared exactly once."""
    block_counts = df.groupBy(*group_cols).agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    return (
        df.join(materialize(block_counts), list(group_cols))
        .withColumn("block", pmod(xxhash64("ticker"), "n_blocks"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("n_blocks", "other")
    )


def _find_pairs_above_threshold(
    tile: pa.Table, matrix: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return row indices and dot products of the tile's assigned pairs at or above ``threshold``."""
    block = tile["block"].to_numpy()
    low_block, high_block = (tile[name][0].as_py() for name in _TILE_KEY)
    left = np.flatnonzero(block == low_block)
    right = np.flatnonzero(block == high_block)
    products = matrix[left] @ matrix[right].T
    is_match = products >= threshold
    i, j = np.nonzero(np.triu(is_match, 1) if low_block == high_block else is_match)
    return left[i], right[j], products[i, j]


@dataclass(frozen=True)
class _Hyperplanes:
    """Random-hyperplane LSH (Charikar, 2002), tuned to a similarity threshold and vector count.

    Each signature bit records which side of a hyperplane a vector lies on. A band is a small subset
    of those bits, and only vectors that match on an entire band are compared.
    """

    bands: np.ndarray
    min_agreement: float
    seed: int

    @classmethod
    def tuned(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "_Hyperplanes":
        """Choose a band width that keeps buckets small and a band count that meets ``miss_rate``."""
        bit_match_prob = min(1 - math.acos(threshold) / math.pi, 0.999)
        band_width = max(1, math.ceil(math.log2(max(n_vectors, 1) / 256)))
        n_bands = math.ceil(
            math.log(miss_rate) / math.log(1 - bit_match_prob**band_width)
        )
        rng = np.random.default_rng(seed)
        bands = [
            rng.choice(_SIGNATURE_BITS, band_width, replace=False)
            for _ in range(n_bands)
        ]
        margin = 4.5 * math.sqrt(
            bit_match_prob * (1 - bit_match_prob) / _SIGNATURE_BITS
        )
        return cls(np.array(bands), bit_match_prob - margin, seed)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each vector's entries with its signature and its bucket for each band."""
        for vectors in split_batches(batches):
            matrix, days = to_normalized_matrix(vectors)
            bits = (
                matrix @ np.array([self._coordinates(day) for day in days.tolist()]) > 0
            )
            buckets = bits[:, self.bands] @ (1 << np.arange(self.bands.shape[1]))
            signatures = [row.tobytes() for row in np.packbits(bits, axis=1)]
            hashed = vectors.drop_columns("entries").append_column(
                "signature", signatures
            )
            yield hashed.append_column("buckets", list(buckets))

    def _coordinates(self, day: int) -> np.ndarray:
        return np.random.default_rng([self.seed, day % 2**32]).standard_normal(
            _SIGNATURE_BITS
        )

    def candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile's pairs with similar signatures and no collision in an earlier band."""
        packed = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        bits = np.unpackbits(packed).reshape(tile.num_rows, _SIGNATURE_BITS)
        min_dot_product = (2 * self.min_agreement - 1) * _SIGNATURE_BITS
        left, right, _ = _find_pairs_above_threshold(
            tile, 2 * bits.astype(np.float32) - 1, min_dot_product
        )
        for band in self.bands[: tile["band"][0].as_py()]:
            if not len(left):
                break
            band_differs = (bits[np.ix_(left, band)] != bits[np.ix_(right, band)]).any(
                axis=1
            )
            left = left[band_differs]
            right = right[band_differs]
        return left, right


def _build_candidate_tiles(
    vectors: DataFrame, group_cols: Sequence[str], lsh: _Hyperplanes, block_size: int
) -> GroupedData:
    """Build tiles for each LSH bucket, keeping only vectors with a candidate match in the tile.

    The search shuffles only compact signatures. Full vectors are joined back after filtering.
    """

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*lsh.candidates(tile)))

    hashed_schema = f"{vectors.drop('entries').schema.toDDL()}, signature binary, buckets array<bigint>"
    hashed = materialize(vectors.mapInArrow(lsh.sign, hashed_schema))
    bucketed = hashed.select("*", posexplode("buckets").alias("band", "bucket")).drop(
        "buckets"
    )
    bucket_key = [*group_cols, "band", "bucket"]
    tiles = _build_tiles(bucketed, bucket_key, block_size)
    candidates = tiles.groupBy(bucket_key + _TILE_KEY).applyInArrow(
        filter_candidates, tiles.schema
    )
    return candidates.join(vectors.select("ticker", "entries"), "ticker").groupBy(
        bucket_key + _TILE_KEY
    )


def similar_pairs(
    vectors: DataFrame,
    threshold: float = 0.8,
    miss_rate: float = 0.002,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find pairs with cosine similarity >= ``threshold``, using LSH to avoid comparing all pairs.

    Similarities are exact, so there are no false positives. A pair at the threshold is missed with
    a probability of about ``miss_rate``; more similar pairs are missed less often.
    """
    vectors = materialize(vectors)
    lsh = _Hyperplanes.tuned(vectors.count(), threshold, miss_rate, seed)

    def score_candidates(tile: pa.Table) -> pa.Table:
        left, right = lsh.candidates(tile)
        matrix, _ = to_normalized_matrix(tile)
        cosines = (matrix @ matrix.T)[left, right]
        tickers = tile["ticker"]
        return pa.table(
            {"a": tickers.take(left), "b": tickers.take(right), "similarity": cosines}
        )

    return (
        _build_candidate_tiles(vectors, [], lsh, block_size)
        .applyInArrow(score_candidates, "a string, b string, similarity double")
        .filter(col("similarity") >= threshold)
        .select(least("a", "b"), greatest("a", "b"), "similarity")
        .toDF("ticker_a", "ticker_b", "similarity")
    )


def _find_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _find_spanning_edges(
    tiles: GroupedData, threshold: float, to_matrix: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Return edges that connect the similar vectors in each tile, at most one edge per row."""

    def build_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        left, right, _ = _find_pairs_above_threshold(tile, to_matrix(tile), threshold)
        labels = _find_connected_components(tile.num_rows, left, right)
        non_roots = np.flatnonzero(labels != np.arange(tile.num_rows))
        tickers = tile["ticker"]
        return pa.table(
            {"node": tickers.take(non_roots), "target": tickers.take(labels[non_roots])}
        )

    return tiles.applyInArrow(build_edges, "node string, target string")


def correlation_groups(
    vectors: DataFrame,
    sector_map: DataFrame,
    threshold: float = 0.8,
    miss_rate: float = 0.0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group each sector's tickers into connected components by cosine similarity >= ``threshold``.

    The result is exact by default. Task size is bounded regardless of sector size, but the task
    count is quadratic in the number of blocks, minus tiles pruned by the angular distance between
    tight clusters. For sectors with millions of tickers, set a per-edge ``miss_rate`` to switch to
    the approximate search used by :func:`similar_pairs`.
    """
    vectors = materialize(with_mapped_sector(vectors, sector_map))
    if miss_rate:
        lsh = _Hyperplanes.tuned(vectors.count(), threshold, miss_rate, seed=0)
        tiles = _build_candidate_tiles(vectors, ["sector"], lsh, block_size)
        edges = _find_spanning_edges(
            tiles, threshold, lambda tile: to_normalized_matrix(tile)[0]
        )
    else:
        tiles = build_pivot_tiles(vectors, threshold, block_size).groupBy(
            "sector", *_TILE_KEY
        )
        edges = _find_spanning_edges(tiles, threshold, unpack)
    non_roots = connected_components(edges).toDF("ticker", "group_ticker")
    group_sizes = non_roots.groupBy("group_ticker").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        vectors.join(non_roots, "ticker", "left")
        .withColumn("group_ticker", coalesce("group_ticker", "ticker"))
        .join(group_sizes, "group_ticker", "left")
        .select(
            "ticker", "group_ticker", coalesce("group_size", lit(1)).alias("group_size")
        )
    )
