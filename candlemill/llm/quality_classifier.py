"""Supervised quality classifier using kernel ridge regression with isotonic calibration.

Random Fourier features approximate a Gaussian kernel over text statistics with a fixed-size linear
model. The normal equations are aggregated across partitions, so training uses every label while
the data collected to the driver does not grow with the number of labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, stddev_pop

from candlemill.llm.frames import binary_labels, stage
from candlemill.llm.text_statistics import (
    N_STATISTICS,
    compute_column_statistics,
    text_statistics,
)
from candlemill.operators.summing import Batches, sum_over_partitions

# Number of histogram bins for ridge scores. The targets are 0 and 1; the bins span -0.5 to 1.5.
_STEPS = 2000


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, followed by an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample features for a Gaussian kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack((cosines, np.ones(len(cosines))))


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1 based only on the full ``text``.

        Null text is treated as an empty string, and identical texts get the same score.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            ridge_scores = (
                self.features(compute_column_statistics(texts)) @ self.weights
            )
            return pa.array(np.interp(ridge_scores, *self.curve))

        return docs.withColumn("score", arrow_udf(predict_proba, "double")("text"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on ``docs (doc_id, text)`` and ``labels (doc_id, label)``.

    Extra columns are ignored, as are labels that are not 0 or 1, conflict or have no matching
    document. Duplicate documents count once per occurrence. If all labels have the same value,
    every text gets that value as its score. With no labels, every score is 0.5.
    """
    statistics_df = docs.select(
        "doc_id", text_statistics(col("text")).alias("statistics")
    )
    labelled_df = statistics_df.join(binary_labels(labels), "doc_id").select(
        "statistics", "label"
    )
    train_df = stage(labelled_df.hint("rebalance"))
    feature_map = FourierFeatures.draw(_kernel_widths(train_df), n_features, seed)
    n_weights = n_features + 1

    def accumulate_normal_equations(batches: Batches) -> np.ndarray:
        total = np.zeros((n_weights, n_weights + 1))
        for statistics, targets in _iter_training_arrays(batches):
            features = feature_map(statistics)
            total += features.T @ np.column_stack((features, targets))
        return total

    equations = sum_over_partitions(
        train_df, accumulate_normal_equations, n_weights, n_weights + 1
    )
    # Avoid ``inv``: it deadlocks in some OpenBLAS builds after a fork, e.g. to launch the JVM.
    inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(n_weights), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    def build_score_histogram(batches: Batches) -> np.ndarray:
        """Count rows and positive labels in each leave-one-out score bin."""
        histogram = np.zeros((_STEPS, 2))
        for statistics, targets in _iter_training_arrays(batches):
            features = feature_map(statistics)
            leverage = np.minimum((features @ inverse * features).sum(axis=1), 1 - 1e-9)
            loo_scores = (features @ weights - leverage * targets) / (1 - leverage)
            bin_idx = np.clip((loo_scores + 0.5) * _STEPS / 2, 0, _STEPS - 1).astype(
                int
            )
            np.add.at(
                histogram, bin_idx, np.column_stack((np.ones_like(targets), targets))
            )
        return histogram

    counts, positives = sum_over_partitions(
        train_df, build_score_histogram, _STEPS, 2
    ).T
    bin_midpoints = (np.arange(_STEPS) + 0.5) * 2 / _STEPS - 0.5
    return QualityModel(
        feature_map, weights, fit_isotonic_curve(bin_midpoints, counts, positives)
    )


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of the positive rate on ``scores``, which must be ascending.

    Uses the pool adjacent violators algorithm and returns one point per pool, at its mean score.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack((scores * counts, positives, counts))[counts > 0]:
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.array(pools or [(0.0, 0.5, 1.0)]).T
    return score_sums / counts, positives / counts


def _iter_training_arrays(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        statistics = batch["statistics"].flatten().to_numpy().reshape(-1, N_STATISTICS)
        yield statistics, batch["label"].to_numpy().astype(float)


def _kernel_widths(train_df: DataFrame) -> np.ndarray:
    """Estimate kernel bandwidths that put a typical example at unit distance from the mean."""
    stddev_df = train_df.agg(
        *(stddev_pop(col("statistics")[i]) for i in range(N_STATISTICS))
    )
    return np.sqrt(N_STATISTICS) * np.array(
        [max(stddev or 0, 0.01) for stddev in stddev_df.first()]
    )
