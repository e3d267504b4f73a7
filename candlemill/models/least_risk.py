"""Fully invested, long-only minimum-variance portfolio.

The solution is the minimum-norm point in the convex hull of the tickers' return vectors, and needs
no more tickers than there are days. It is therefore solved on a working set of about that size,
while executors scan the whole market for tickers that would reduce the variance. The scan also
bounds the optimality gap. The market-wide covariance matrix is never built.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, broadcast, coalesce, col, lit, size, sqrt

from candlemill.errors import ConvergenceError
from candlemill.operators.summing import Batches
from candlemill.operators.vectors import (
    collect_distinct_days,
    split_batches,
    to_normalized_rows,
)
from candlemill.settings import BARS_PER_YEAR
from candlemill.sources.scratch import materialize

_MAX_ITERATIONS = 200
# Thresholds for treating a volatility (absolute) or a weight (relative to the largest) as zero.
_RISK_EPSILON = 5e-7
_WEIGHT_EPSILON = 1e-7


def min_variance_weights(
    vectors: DataFrame, tolerance: float = 0.002, entrants: int = 256
) -> DataFrame:
    """Return each ticker's annualised ``volatility``, ``weight`` and the ``portfolio_volatility``.

    The portfolio volatility is within a relative ``tolerance`` of the minimum. Each iteration
    scans the market and adds up to ``entrants`` tickers to the working set.
    """
    sum_of_squares = aggregate("entries.value", lit(0.0), lambda acc, x: acc + x * x)
    volatility = sqrt(sum_of_squares * BARS_PER_YEAR / size("entries"))
    vectors = materialize(
        vectors.select("ticker", "entries", volatility.alias("volatility"))
    )
    weights, risk = _solve_min_variance(vectors, tolerance, entrants)
    holdings = broadcast(vectors.sparkSession.createDataFrame(weights))
    return vectors.join(holdings, "ticker", "left").select(
        "ticker",
        "volatility",
        coalesce("weight", lit(0.0)).alias("weight"),
        lit(risk).alias("portfolio_volatility"),
    )


def _solve_min_variance(
    vectors: DataFrame, tolerance: float, entrants: int
) -> tuple[pa.Table, float]:
    days = collect_distinct_days(vectors)
    working_set = vectors.orderBy("volatility", "ticker").limit(entrants).toArrow()
    if not len(working_set):
        return (
            working_set.select(["ticker", "volatility"]).rename_columns(
                ["ticker", "weight"]
            ),
            0.0,
        )
    for _ in range(_MAX_ITERATIONS):
        weights = _min_norm_weights(_annualized_matrix(working_set, days))
        is_nonzero = weights > _WEIGHT_EPSILON * weights.max()
        working_set = working_set.filter(is_nonzero)
        weights = weights[is_nonzero] / weights[is_nonzero].sum()
        portfolio = weights @ _annualized_matrix(working_set, days)
        risk = float(np.linalg.norm(portfolio))
        # The lowest ticker covariance with the portfolio is a lower bound for any convex combination.
        threshold = risk * (risk - _RISK_EPSILON) / (1 + tolerance)
        candidates = _with_covariance(vectors, days, portfolio).filter(
            col("covariance") < threshold
        )
        entering = (
            candidates.orderBy("covariance", "ticker")
            .limit(entrants)
            .drop("covariance")
        )
        if risk <= _RISK_EPSILON or not len(entering := entering.toArrow()):
            return pa.table({"ticker": working_set["ticker"], "weight": weights}), risk
        working_set = pa.concat_tables([working_set, entering.cast(working_set.schema)])
    raise ConvergenceError(
        f"the portfolio still improved after {_MAX_ITERATIONS} passes"
    )


def _annualized_matrix(
    vectors: pa.Table | pa.RecordBatch, days: np.ndarray
) -> np.ndarray:
    """Build a dense ticker-by-day matrix in which each row's norm is its annualised volatility."""
    return to_normalized_rows(vectors, days) * vectors["volatility"].to_numpy()[:, None]


def _with_covariance(
    vectors: DataFrame, days: np.ndarray, portfolio: np.ndarray
) -> DataFrame:
    def append_covariance(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            yield chunk.append_column(
                "covariance", _annualized_matrix(chunk, days) @ portfolio
            )

    return vectors.mapInArrow(
        append_covariance, f"{vectors.schema.toDDL()}, covariance double"
    )


def _min_norm_weights(matrix: np.ndarray) -> np.ndarray:
    """Return positive, unnormalised weights for the minimum-norm convex combination of the rows.

    Minimises ``|weights @ matrix|**2 + (sum(weights) - 1)**2`` with an interior-point method.
    """
    gram = matrix @ matrix.T
    gram = gram / gram.diagonal().mean() + 1
    weights = np.full(len(gram), 1 / len(gram))
    slack = np.ones(len(gram))
    for _ in range(_MAX_ITERATIONS):
        if weights @ slack < 1e-15:
            return weights
        target_slack = 0.1 * (weights @ slack) / len(gram) / weights
        hessian = gram + np.diag(slack / weights + 1e-12)
        step = _cholesky_solve(hessian, 1 + target_slack - gram @ weights)
        slack_step = target_slack - slack - slack / weights * step
        step_size = 1 / max(
            1, 1.02 * (-step / weights).max(), 1.02 * (-slack_step / slack).max()
        )
        weights = weights + step_size * step
        slack = slack + step_size * slack_step
    raise ConvergenceError("the weights of the working set did not settle")


def _cholesky_solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``matrix @ x = rhs`` by Cholesky decomposition.

    Avoids ``numpy.linalg.solve``, which can deadlock in a process that has forked.
    """
    lower = np.linalg.cholesky(matrix)
    solution = rhs.copy()
    for i, row in enumerate(lower):
        solution[i] = (solution[i] - row[:i] @ solution[:i]) / row[i]
    for i in reversed(range(len(lower))):
        solution[i] /= lower[i, i]
        solution[:i] -= solution[i] * lower[i, :i]
    return solution
