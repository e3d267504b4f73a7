"""Cluster tickers into peer groups by return, volatility and turnover."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    lit,
    log,
    stddev_samp,
)

from candlemill.errors import ConvergenceError
from candlemill.functions.numeric import is_non_constant
from candlemill.functions.series import log_return
from candlemill.operators.returns import turnover
from candlemill.settings import BARS_PER_YEAR
from candlemill.sources.scratch import materialize

_FEATURES = ("annual_return", "log_volatility", "log_turnover")


def risk_profiles(bars: DataFrame, min_returns: int = 200) -> DataFrame:
    """Compute the annual return, log volatility and log turnover of each eligible ticker.

    A ticker needs at least ``min_returns`` returns, non-zero return variance and positive turnover.
    """
    return (
        bars.withColumn("move", log_return())
        .groupBy("ticker")
        .agg(
            (BARS_PER_YEAR * avg("move")).alias("annual_return"),
            log(math.sqrt(BARS_PER_YEAR) * stddev_samp("move")).alias("log_volatility"),
            log(avg(turnover())).alias("log_turnover"),
            ((count("move") >= min_returns) & is_non_constant("move")).alias(
                "established"
            ),
        )
        .filter(col("established") & isnotnull("log_turnover"))
        .drop("established")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the standardised features."""
    profiles = materialize(profiles)
    if profiles.select(*_FEATURES).distinct().limit(2).count() < 2:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("point", array_to_vector(array(*_FEATURES)))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled = scaler.fit(points).transform(points)
    k_means = KMeans(
        k=n_clusters, seed=seed, maxIter=1000, tol=0.01, predictionCol="cluster"
    )
    model = k_means.fit(scaled)
    if model.summary.numIter >= k_means.getMaxIter():
        raise ConvergenceError("the peer groups did not settle")
    return model.transform(scaled).select(*profiles.columns, "cluster")
