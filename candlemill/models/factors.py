"""Statistical factor model for the returns of all tickers.

The return matrix has one row per ticker and one column per day. Its leading right singular vectors
are computed by subspace iteration: executors multiply their rows by a small block of basis vectors,
so only that block (days by vectors) is transferred between the driver and the executors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.errors import ConvergenceError
from candlemill.operators.summing import Batches, sum_over_partitions
from candlemill.operators.vectors import (
    collect_distinct_days,
    split_batches,
    to_normalized_rows,
)
from candlemill.schemas import DOUBLE, STRING, schema
from candlemill.sources.scratch import materialize

# The number of extra vectors per block, and the number of blocks retained in the subspace. Both
# speed up convergence when eigenvalues are close together.
_OVERSAMPLING = 61
_MAX_SUBSPACE_BLOCKS = 4
_MAX_ITERATIONS = 200
_EPSILON = 1e-12


def _multiply_by_gram(
    vectors: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ block``, where ``A`` is the row-normalised return matrix."""

    def multiply_partition(batches: Batches) -> np.ndarray:
        product = np.zeros_like(block)
        for chunk in split_batches(batches):
            matrix = to_normalized_rows(chunk, days)
            product += matrix.T @ (matrix @ block)
        return product

    return sum_over_partitions(vectors, multiply_partition, *block.shape)


def _top_eigenvectors(
    vectors: DataFrame, days: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    """Return the Gram matrix's top ``k`` eigenvectors as columns, zero-padded beyond its rank.

    Signs are chosen so that each column has a non-negative sum. Each iteration expands the search
    subspace with the residuals of the current leading eigenvector estimates.
    """
    block_size = k + _OVERSAMPLING
    basis = gram_basis = np.zeros((len(days), 0))
    residuals = np.random.default_rng(0).standard_normal((len(days), block_size))
    for _ in range(_MAX_ITERATIONS):
        block = np.linalg.qr(np.hstack((basis, residuals)))[0][:, basis.shape[1] :]
        basis = np.hstack((basis, block))
        gram_basis = np.hstack((gram_basis, _multiply_by_gram(vectors, days, block)))
        eigenvalues, rotation = np.linalg.eigh(basis.T @ gram_basis)
        top_indices = np.argsort(-eigenvalues)[: _MAX_SUBSPACE_BLOCKS * block_size]
        eigenvalues = eigenvalues[top_indices]
        rotation = rotation[:, top_indices]
        basis = basis @ rotation
        gram_basis = gram_basis @ rotation
        residuals = (gram_basis - basis * eigenvalues)[:, :block_size]
        if np.linalg.norm(residuals[:, :k], axis=0).max() <= tolerance * eigenvalues[0]:
            eigenvectors = basis[:, eigenvalues > _EPSILON * eigenvalues[0]][:, :k]
            sign_aligned = eigenvectors * np.where(eigenvectors.sum(axis=0) < 0, -1, 1)
            return np.pad(sign_aligned, [(0, 0), (0, k - sign_aligned.shape[1])])
    raise ConvergenceError(f"the factors still moved after {_MAX_ITERATIONS} passes")


def factor_loadings(
    vectors: DataFrame, n_factors: int = 3, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the loadings of each ticker's normalised return vector on the leading factors."""
    output_schema = schema(
        ticker=STRING, **{f"loading_{i + 1}": DOUBLE for i in range(n_factors)}
    )
    vectors = materialize(vectors)
    days = collect_distinct_days(vectors)
    if not len(days):
        return vectors.sparkSession.createDataFrame([], output_schema)
    factors = _top_eigenvectors(vectors, days, n_factors, tolerance)

    def project_partition(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            loadings = to_normalized_rows(chunk, days) @ factors
            yield pa.record_batch(
                [chunk["ticker"], *loadings.T], names=output_schema.names
            )

    return vectors.mapInArrow(project_partition, output_schema)
