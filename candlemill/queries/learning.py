"""Model queries. Predictive models train on earlier years and score the run date's year."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.models.anomalies import score_bars
from candlemill.models.direction import predict_direction
from candlemill.models.factors import factor_loadings
from candlemill.models.garch import fit_garch
from candlemill.models.peer_groups import cluster_profiles, risk_profiles
from candlemill.models.regimes import label_regimes
from candlemill.models.sectors import classify_sectors
from candlemill.models.volatility import forecast_volatility
from candlemill.operators.vectors import build_return_vectors
from candlemill.queries.dataset import Dataset


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bar's probability of a higher next close, alongside the actual outcome."""
    data = Dataset(spark, data_dir)
    return predict_direction(
        data.usable_silver(), data.limits.run_date.replace(month=1, day=1)
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility 30 bars ahead of each bar, alongside the realized value."""
    data = Dataset(spark, data_dir)
    return forecast_volatility(
        data.usable_silver(), data.limits.run_date.replace(month=1, day=1)
    )


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticker's sector from its prices, alongside its mapped sector."""
    data = Dataset(spark, data_dir)
    return classify_sectors(data.usable_bars(), data.table("sector_map"))


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five peer groups by return, volatility and traded value."""
    return cluster_profiles(
        risk_profiles(Dataset(spark, data_dir).usable_bars("volume"))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loadings on the top three common return factors."""
    return factor_loadings(build_return_vectors(Dataset(spark, data_dir).usable_bars()))


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) per ticker and return the parameters and next-bar volatility forecast."""
    return fit_garch(Dataset(spark, data_dir).usable_bars())


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as calm or turbulent using a single market-wide hidden Markov model."""
    return label_regimes(Dataset(spark, data_dir).usable_bars())


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score and a review flag for each usable bar."""
    return score_bars(
        Dataset(spark, data_dir).usable_bars("open", "high", "low", "volume")
    )
