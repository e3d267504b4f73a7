"""Risk, correlation and portfolio queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from candlemill.models.least_risk import min_variance_weights
from candlemill.operators import risk, similarity
from candlemill.operators.backtest import backtest_trend_portfolio
from candlemill.operators.corporate import adjust_for_corporate_actions
from candlemill.operators.indicators import to_silver
from candlemill.operators.irregularities import find_unit_errors
from candlemill.operators.quality import filter_usable_bars
from candlemill.operators.vectors import build_return_vectors
from candlemill.queries.dataset import Dataset
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return risk.max_drawdown(Dataset(spark, data_dir).usable_bars())


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day 95% value at risk and expected shortfall per ticker and year."""
    return risk.value_at_risk(Dataset(spark, data_dir).usable_bars())


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's market beta and correlation over a rolling window of 60 returns."""
    return risk.rolling_beta(Dataset(spark, data_dir).usable_bars())


def sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily sector returns."""
    data = Dataset(spark, data_dir)
    return risk.sector_correlation(data.usable_bars(), data.table("sector_map"))


def top_traded_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation matrices of the 50 most traded tickers."""
    return risk.top_traded_correlation(Dataset(spark, data_dir).usable_bars("volume"))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of correlated tickers within each sector."""
    data = Dataset(spark, data_dir)
    vectors = build_return_vectors(data.usable_bars())
    return similarity.correlation_groups(vectors, data.table("sector_map"))


def min_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fully invested, long-only minimum-variance portfolio over all tickers."""
    return min_variance_weights(
        build_return_vectors(Dataset(spark, data_dir).usable_bars())
    )


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily portfolio value for tickers above their 50-bar SMA, rebalanced monthly."""
    data = Dataset(spark, data_dir)
    bars_with_ticker = data.closes().dropna(subset="ticker")
    silver = materialize(
        to_silver(bars_with_ticker).select(*BAR_KEY, "close", "sma_50")
    )
    unit_errors = find_unit_errors(
        silver.filter(isnotnull("date") & (col("close") > 0))
    )
    bars = filter_usable_bars(silver, data.limits)
    prices = adjust_for_corporate_actions(bars, data.table("corporate_actions")).select(
        *BAR_KEY, "adjusted_close"
    )
    valid_bars = bars.join(prices, list(BAR_KEY)).join(
        unit_errors, list(BAR_KEY), "left_anti"
    )
    adjusted_bars = valid_bars.withColumnRenamed("adjusted_close", "price")
    return backtest_trend_portfolio(adjusted_bars, data.table("trading_days"))
