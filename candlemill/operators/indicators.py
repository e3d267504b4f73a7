"""Rolling indicators over deduplicated bars.

Periods count bars, not calendar days. There is no warm-up period: early rows use partial windows.
A null close counts towards the window length but is excluded from means and standard deviations.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from candlemill.functions.numeric import ROUNDING_EPSILON, log_ratio, round_half_up
from candlemill.functions.rolling import RollingStats
from candlemill.functions.series import lag_bars, repartition_by_ticker
from candlemill.settings import BARS_PER_YEAR, IndicatorPeriods

SILVER_PERIODS = IndicatorPeriods()
# Decimal places of the stored indicators.
SILVER_DECIMALS = {
    "log_return": 6,
    "sma_20": 4,
    "sma_50": 4,
    "bb_upper": 4,
    "bb_lower": 4,
    "bb_width": 4,
    "rsi_14": 2,
    "volatility_30d": 4,
}


def gain_and_loss(close: Column, previous_close: Column) -> dict[str, Column]:
    """Return non-negative gain and loss expressions. Both are 0 when the price change is null."""
    return {
        "gain": greatest(close - previous_close, lit(0.0)),
        "loss": greatest(previous_close - close, lit(0.0)),
    }


def relative_strength(gain: Column, loss: Column) -> Column:
    """Compute RSI as ``100 * gain / (gain + loss)``. Zero loss gives 100, even with zero gain."""
    return when(loss == 0, 100.0).otherwise(100 * try_divide(gain, gain + loss))


def with_indicators(
    bars: DataFrame, periods: IndicatorPeriods = SILVER_PERIODS
) -> DataFrame:
    """Add the unrounded indicators and their intermediate columns.

    The columns are ``log_return``, ``gain``, ``loss``, ``avg_gain``, ``avg_loss``, ``bb_upper``,
    ``bb_lower``, ``bb_width`` and, named after their periods, ``sma_N``, ``stddev_N``, ``rsi_N``
    and ``volatility_Nd``. All share one shuffle and one sort, and Spark prunes unused columns.
    """
    close = col("close")
    previous_close = col("previous_close")
    change_cols = {
        "log_return": log_ratio(close, previous_close),
        **gain_and_loss(close, previous_close),
    }
    rolling = RollingStats()
    daily_volatility = rolling.deviation("log_return", periods.volatility)
    rolling_cols = {
        **{f"sma_{n}": rolling.mean("close", n) for n in (*periods.sma, periods.band)},
        f"stddev_{periods.band}": rolling.deviation("close", periods.band),
        "avg_gain": rolling.mean("gain", periods.rsi),
        "avg_loss": rolling.mean("loss", periods.rsi),
        f"volatility_{periods.volatility}d": daily_volatility
        * math.sqrt(BARS_PER_YEAR),
    }
    middle_band = col(f"sma_{periods.band}")
    half_width = periods.band_multiple * col(f"stddev_{periods.band}")
    derived_cols = {
        "bb_upper": middle_band + half_width,
        "bb_lower": middle_band - half_width,
        "bb_width": 2 * half_width,
        f"rsi_{periods.rsi}": relative_strength(col("avg_gain"), col("avg_loss")),
    }
    series = (
        repartition_by_ticker(bars)
        .withColumn("previous_close", lag_bars(close))
        .withColumns(change_cols)
    )
    return (
        rolling.add(series, rolling_cols)
        .withColumns(derived_cols)
        .drop("previous_close")
    )


def to_silver(bars: DataFrame, epsilon: float = ROUNDING_EPSILON) -> DataFrame:
    """Add the eight silver-layer indicators, rounding only the final values."""
    rounded_cols = [
        round_half_up(name, decimals, epsilon).alias(name)
        for name, decimals in SILVER_DECIMALS.items()
    ]
    return with_indicators(bars).select(*bars.columns, *rounded_cols)
