"""Technical indicators and other per-ticker time series queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.operators import calendars, marts, smoothing
from candlemill.operators.cleaning import select_deduplicated_bars
from candlemill.operators.indicators import to_silver, with_indicators
from candlemill.queries.dataset import EXAMPLE_TICKER, Dataset
from candlemill.schemas import BAR_KEY
from candlemill.settings import IndicatorPeriods

CUSTOM_PERIODS = IndicatorPeriods(
    sma=(200,), band=10, band_multiple=1.5, rsi=7, volatility=90
)


def _select_silver_columns(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return to_silver(Dataset(spark, data_dir).closes()).select(
        *BAR_KEY, "close", *names
    )


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's log return relative to the previous bar."""
    return _select_silver_columns(spark, data_dir, "log_return")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20- and 50-bar simple moving averages of the close."""
    return _select_silver_columns(spark, data_dir, "sma_20", "sma_50")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations above and below the 20-bar SMA."""
    return _select_silver_columns(spark, data_dir, "bb_upper", "bb_lower", "bb_width")


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's RSI from simple averages of the last 14 gains and losses."""
    return _select_silver_columns(spark, data_dir, "rsi_14")


def annualised_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's annualised volatility from the last 30 log returns."""
    return _select_silver_columns(spark, data_dir, "volatility_30d")


def indicators_custom_periods(
    spark: SparkSession, data_dir: str, periods: IndicatorPeriods = CUSTOM_PERIODS
) -> DataFrame:
    """Compute unrounded indicators for the given periods, including intermediate values."""
    indicators = with_indicators(Dataset(spark, data_dir).usable_bars(), periods)
    band_renames = {"bb_upper": "band_upper", "bb_lower": "band_lower"}
    return indicators.withColumnsRenamed(band_renames).select(
        *BAR_KEY,
        *(f"sma_{period}" for period in periods.sma),
        f"stddev_{periods.band}",
        *band_renames.values(),
        "gain",
        "loss",
        "avg_gain",
        "avg_loss",
        f"rsi_{periods.rsi}",
        f"volatility_{periods.volatility}d",
    )


def latest_bars(
    spark: SparkSession, data_dir: str, ticker: str = EXAMPLE_TICKER, count: int = 5
) -> DataFrame:
    """Return the latest ``count`` silver rows for a ticker."""
    # Unlike a filter on the trimmed ticker, this can be pushed down to skip row groups.
    raw = (
        Dataset(spark, data_dir)
        .table("raw_bars")
        .filter(col("ticker").contains(ticker))
    )
    return marts.latest_bars(
        to_silver(select_deduplicated_bars(raw, ["close"])), ticker, count
    )


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, MACD and its 9-bar signal line."""
    return smoothing.ema_macd(Dataset(spark, data_dir).usable_bars())


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI and average true range with Wilder's smoothing, as used in charting tools."""
    return smoothing.wilder_rsi_atr(Dataset(spark, data_dir).usable_bars("high", "low"))


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peaks and troughs confirmed by a 20% reversal."""
    return smoothing.price_swings(Dataset(spark, data_dir).usable_bars())


def year_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's 52-week closing high and low, and flag new highs and lows."""
    return calendars.year_high_low(Dataset(spark, data_dir).usable_bars())


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trailing returns over 7, 30 and 365 calendar days."""
    return calendars.trailing_returns(Dataset(spark, data_dir).usable_bars())


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    bars = Dataset(spark, data_dir).usable_bars("open", "high", "low", "volume")
    return calendars.period_bars(bars)


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every trading day in each ticker's history, forward-filling gaps."""
    data = Dataset(spark, data_dir)
    return calendars.fill_calendar(data.usable_bars(), data.table("trading_days"))
