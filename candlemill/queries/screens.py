"""Indicator-based screens, trading signals and their forward returns."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import irregularities, signals
from candlemill.queries.dataset import Dataset


def indicator_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest indicators, with its trend, RSI zone and band position."""
    return signals.screener(Dataset(spark, data_dir).usable_silver())


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when the short SMA crosses the long SMA."""
    return signals.sma_crossovers(Dataset(spark, data_dir).usable_silver())


def bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when the close breaks out of its Bollinger Bands."""
    return signals.bollinger_breakouts(Dataset(spark, data_dir).usable_silver())


def bollinger_squeezes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when band width is at a six-month low, with the one-month forward return."""
    return signals.bollinger_squeezes(Dataset(spark, data_dir).usable_silver())


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bars with an overbought or oversold RSI."""
    return signals.rsi_episodes(Dataset(spark, data_dir).usable_silver())


def rsi_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 5- and 20-bar forward returns by RSI level."""
    return signals.rsi_forward_returns(Dataset(spark, data_dir).usable_silver())


def crossover_rule_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the SMA crossover strategy with buy-and-hold for each ticker."""
    return signals.crossover_rule_returns(Dataset(spark, data_dir).usable_silver())


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a ticker's volume exceeds four times its trailing mean."""
    return irregularities.volume_spikes(Dataset(spark, data_dir).usable_bars("volume"))
