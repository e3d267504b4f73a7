"""Detect calm and turbulent regimes with a two-state hidden Markov model shared by all tickers.

Returns are scaled by each ticker's typical absolute return, so regimes are comparable across low-
and high-volatility stocks. The model is fitted by expectation-maximisation (EM): executors
aggregate the sufficient statistics, and only those sums are collected on each iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from candlemill.errors import ConvergenceError
from candlemill.functions.numeric import clip
from candlemill.functions.series import log_return
from candlemill.operators.vectors import split_batches
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize

# Scaled returns are clipped to this limit; otherwise one regime would fit only the bad prices.
_MAX_MOVE = 6.0
# Pseudo-count for the initial model, which acts as a prior to stabilise fits on very few bars.
_PRIOR_WEIGHT = 1.0


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: per-regime variances of scaled returns and daily transition probabilities."""

    variances: np.ndarray
    transitions: np.ndarray

    def smooth(
        self, returns: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm on arrays of shape ``(n_steps, n_series)``.

        Returns the posterior regime probabilities at each step and the expected transition counts.
        A return of exactly 0 indicates a trading halt or padding and is treated as missing.
        """
        density = np.exp(-0.5 * returns[..., None] ** 2 / self.variances) / np.sqrt(
            self.variances
        )
        emissions = np.where(returns[..., None] == 0, 1.0, density + 1e-300)
        forward = np.empty_like(emissions)
        backward = np.ones_like(emissions)
        predicted = np.array([self.transitions[1, 0], self.transitions[0, 1]])
        for step in range(len(returns)):
            joint = predicted * emissions[step]
            likelihood = joint[:, :1] + joint[:, 1:]
            forward[step] = joint / likelihood
            emissions[step] /= likelihood
            predicted = forward[step] @ self.transitions
        for step in range(len(returns) - 1, 0, -1):
            backward[step - 1] = (emissions[step] * backward[step]) @ self.transitions.T
        next_weights = (emissions * backward * mask[..., None])[1:].reshape(-1, 2)
        return forward * backward, self.transitions * (
            forward[:-1].reshape(-1, 2).T @ next_weights
        )

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each regime's expected day count, sum of squared returns and outgoing transitions."""
        for chunk in split_batches(batches):
            returns, mask = _pad_sequences(chunk)
            posteriors, transitions = self.smooth(returns, mask)
            n_days = np.einsum("ts,tsr->r", returns != 0, posteriors)
            sum_of_squares = np.einsum("ts,tsr->r", returns**2, posteriors)
            yield pa.record_batch(
                {"counts": [np.concatenate([n_days, sum_of_squares, *transitions])]}
            )


_INITIAL_MODEL = RegimeModel(
    np.array([0.8, 4.0]), np.array([[0.97, 0.03], [0.08, 0.92]])
)


def _pad_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded scaled returns and a non-padding mask, both ``(n_steps, n_series)``."""
    lengths = batch["bars"].value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    returns = np.zeros(mask.shape)
    returns[mask] = (
        batch["bars"].flatten().field("log_return").fill_null(0.0).to_numpy()
    )
    scaled = returns / batch["typical_move"].to_numpy()[:, None]
    return np.ascontiguousarray(scaled.clip(-_MAX_MOVE, _MAX_MOVE).T), mask.T


def build_return_sequences(bars: DataFrame) -> DataFrame:
    """Build one row per ticker with its date-ordered returns and typical absolute return."""
    return_col = col("log_return")
    mean_abs_return = avg(when(return_col != 0, F.abs(clip(return_col, 0.2))))
    return (
        bars.withColumn("log_return", log_return())
        .groupBy("ticker")
        .agg(
            sort_array(collect_list(struct("date", return_col))).alias("bars"),
            coalesce(mean_abs_return, lit(1.0)).alias("typical_move"),
        )
    )


def fit_regimes(
    sequences: DataFrame,
    model: RegimeModel = _INITIAL_MODEL,
    tolerance: float = 0.01,
    max_passes: int = 1000,
) -> RegimeModel:
    """Run EM from ``model`` until every parameter's relative change is within ``tolerance``.

    Raises ``ConvergenceError`` if the fit has not converged after ``max_passes`` iterations.
    """
    for _ in range(max_passes):
        counts = sequences.mapInArrow(model.expected_counts, "counts array<double>")
        sums = counts.agg(*(F.sum(col("counts")[i]) for i in range(8))).first()
        n_days, sum_of_squares, *transitions = np.array(
            [value or 0.0 for value in sums]
        ).reshape(4, 2)
        transitions = np.array(transitions) + _PRIOR_WEIGHT * _INITIAL_MODEL.transitions
        variances = (sum_of_squares + _PRIOR_WEIGHT * _INITIAL_MODEL.variances) / (
            n_days + _PRIOR_WEIGHT
        )
        previous = model
        model = RegimeModel(
            variances, transitions / transitions.sum(axis=1, keepdims=True)
        )
        ratios = [
            model.variances / previous.variances,
            *(model.transitions / previous.transitions),
        ]
        if np.allclose(ratios, 1, atol=tolerance):
            return model
    raise ConvergenceError(f"the regimes still moved after {max_passes} passes")


def label_regimes(bars: DataFrame) -> DataFrame:
    """Label each usable bar with its most likely regime.

    Probabilities are smoothed over the whole series, so labels depend on future bars.
    """
    sequences = materialize(build_return_sequences(bars))
    model = fit_regimes(sequences)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            returns, mask = _pad_sequences(chunk)
            prob_turbulent = model.smooth(returns, mask)[0][
                ..., model.variances.argmax()
            ]
            flat_bars = chunk["bars"].flatten()
            yield pa.record_batch(
                {
                    "ticker": chunk["ticker"].take(np.nonzero(mask.T)[0]),
                    "date": flat_bars.field("date"),
                    "log_return": flat_bars.field("log_return"),
                    "prob_turbulent": prob_turbulent.T[mask.T].clip(0, 1),
                }
            )

    scored = sequences.mapInArrow(
        score_partition,
        "ticker string, date date, log_return double, prob_turbulent double",
    )
    regime = when(col("prob_turbulent") > 0.5, "turbulent").otherwise("calm")
    return scored.select(
        *BAR_KEY, "log_return", regime.alias("regime"), "prob_turbulent"
    )
