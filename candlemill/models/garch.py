"""Per-ticker GARCH(1,1) variance model (Bollerslev, 1986).

Variance targeting fixes the long-run variance at the mean squared return, leaving ``alpha`` and
``beta`` to fit. Bad prices make the likelihood multimodal, so fitting uses grid search rather than
gradient descent.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_list, count, sort_array, struct

from candlemill.functions.recurrence import decayed_sums
from candlemill.operators.returns import daily_returns
from candlemill.schemas import DOUBLE, LONG, STRING, schema
from candlemill.settings import BARS_PER_YEAR

# Grid points are integer thousandths. The search is coarse-to-fine: the largest step covers the
# full range, then smaller steps refine around the best pair so far.
_GRID_SCALE = 1000
_GRID_STEPS = (50, 10, 2)


class GarchFit(NamedTuple):
    """Fitted parameters for one series and the annualised volatility forecast for its next bar."""

    alpha: float
    beta: float
    log_likelihood: float
    next_volatility: float


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> GarchFit:
    long_run_variance = squared_returns.mean()
    shocks = np.concatenate([[0.0], squared_returns - long_run_variance])
    # Conditional variance = long-run variance + alpha * (sum of past shocks, decayed by beta).
    decayed_shocks = decayed_sums(
        np.tile(shocks[:, None], len(betas)), betas / _GRID_SCALE
    )
    alpha_idx, beta_idx = np.nonzero(alphas[:, None] + betas < _GRID_SCALE)
    variances = (
        long_run_variance
        + alphas[alpha_idx] / _GRID_SCALE * decayed_shocks[:, beta_idx]
    )
    log_likelihoods = -0.5 * (
        np.log(variances[:-1]) + squared_returns[:, None] / variances[:-1]
    ).sum(axis=0)
    best_idx = log_likelihoods.argmax()
    return GarchFit(
        alphas[alpha_idx[best_idx]] / _GRID_SCALE,
        betas[beta_idx[best_idx]] / _GRID_SCALE,
        log_likelihoods[best_idx],
        np.sqrt(BARS_PER_YEAR * variances[-1, best_idx]),
    )


def fit_series(returns: np.ndarray) -> GarchFit:
    """Fit GARCH(1,1) to one date-ordered return series. At least one return must be non-zero."""

    def build_local_grid(centre: float, step: int) -> np.ndarray:
        points = round(centre * _GRID_SCALE) + step * np.arange(-4, 5)
        return points[(points >= 0) & (points < _GRID_SCALE)]

    squared_returns = returns**2
    coarse_grid = np.arange(0, _GRID_SCALE, _GRID_STEPS[0])
    fit = _grid_search(squared_returns, coarse_grid, coarse_grid)
    for step in _GRID_STEPS[1:]:
        fit = _grid_search(
            squared_returns,
            build_local_grid(fit.alpha, step),
            build_local_grid(fit.beta, step),
        )
    return fit


def fit_garch(bars: DataFrame, min_returns: int = 200) -> DataFrame:
    """Fit a model for each ticker with at least ``min_returns`` returns that are not all zero."""
    output_schema = schema(
        ticker=STRING, n_returns=LONG, **dict.fromkeys(GarchFit._fields, DOUBLE)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.array(
                [fit_series(series.values.to_numpy()) for series in batch["returns"]]
            )
            yield pa.record_batch(
                [batch["ticker"], batch["n_returns"], *fits.T], output_schema.names
            )

    sorted_returns = sort_array(collect_list(struct("date", "log_return")))
    return (
        daily_returns(bars)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_returns"),
            bool_or(col("log_return") != 0).alias("moves"),
            sorted_returns["log_return"].alias("returns"),
        )
        .filter(col("moves") & (col("n_returns") >= min_returns))
        .mapInArrow(fit_partition, output_schema)
    )
