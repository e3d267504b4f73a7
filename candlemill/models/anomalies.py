"""Anomaly scoring for bars, based on return, opening gap, range and volume."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    percentile,
    signum,
    sqrt,
    struct,
)

from candlemill.functions.numeric import clip, log_ratio
from candlemill.functions.series import lag_bars, ticker_window
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize

# Lower bound on each feature's scale, so that a constant series can still be scored.
_MIN_SPREAD = {"move": 1e-3, "gap": 1e-3, "range": 1e-3, "volume": 0.05}
# Scale is estimated from tail quantiles, because most penny stock returns are exactly 0. In a
# normal distribution these quantiles are _NORMAL_WIDTH standard deviations apart.
_QUANTILES = [0.05, 0.5, 0.95]
_NORMAL_WIDTH = 3.29
# Z-scores are clipped to this limit during fitting, so anomalies don't inflate the covariance.
_TRAINING_Z_LIMIT = 4.0


def _robust_z_scores(bars: DataFrame) -> DataFrame:
    """Compute each feature's robust z-score around the ticker's median, filling nulls with 0."""
    volume = col("volume").cast("double")
    features = bars.withColumn("previous_close", lag_bars("close")).select(
        *BAR_KEY,
        "close",
        log_ratio("close", "previous_close").alias("move"),
        log_ratio("open", "previous_close").alias("gap"),
        log_ratio("high", "low").alias("range"),
        (signum(volume) * log1p(F.abs(volume))).alias("volume"),
    )
    quantiles = {
        f"{name}_quantiles": percentile(name, _QUANTILES).over(ticker_window())
        for name in _MIN_SPREAD
    }

    def z_score(name: str) -> Column:
        lower, median, upper = (col(f"{name}_quantiles")[i] for i in range(3))
        scale = greatest((upper - lower) / _NORMAL_WIDTH, lit(_MIN_SPREAD[name]))
        return coalesce((col(name) - median) / scale, lit(0.0)).alias(name)

    return features.withColumns(quantiles).select(
        *BAR_KEY, "close", *map(z_score, _MIN_SPREAD)
    )


def _fit_whitening_matrix(z_scores: DataFrame) -> np.ndarray:
    """Fit a matrix that decorrelates typical bars' z-scores and scales them to unit variance."""
    n_features = len(_MIN_SPREAD)
    clipped = [clip(col(name), _TRAINING_Z_LIMIT) for name in _MIN_SPREAD]
    moments = z_scores.agg(*(avg(x * y) for x in clipped for y in clipped)).first()
    covariance = np.array([value or 0.0 for value in moments]).reshape(
        n_features, n_features
    )
    return np.linalg.inv(np.linalg.cholesky(covariance + 0.01 * np.eye(n_features)))


def score_bars(bars: DataFrame, review_threshold: float = 8.0) -> DataFrame:
    """Score each usable bar by Mahalanobis distance and report its most anomalous feature.

    Features are standardised against the ticker's own history. Their covariance is estimated
    across the whole market, so a wide range is less anomalous on a high-volume day.
    """
    z_scores = materialize(_robust_z_scores(bars))
    components = [
        sum(weight * col(name) for weight, name in zip(row, _MIN_SPREAD))
        for row in _fit_whitening_matrix(z_scores).tolist()
    ]
    score = sqrt(sum(component * component for component in components))
    top_feature = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(name).alias("name"))
            for name in _MIN_SPREAD
        )
    )
    scored = z_scores.select(
        *BAR_KEY,
        "close",
        score.alias("anomaly_score"),
        top_feature["name"].alias("main_feature"),
    )
    return scored.withColumn("for_review", col("anomaly_score") > review_threshold)
