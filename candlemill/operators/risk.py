"""Downside risk and correlation metrics over usable bars."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    covar_samp,
    desc,
    greatest,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)

from candlemill.functions.numeric import pearson, sum_or_zero
from candlemill.functions.rolling import RollingStats
from candlemill.functions.series import (
    bar_number,
    expanding_window,
    repartition_by_ticker,
    ticker_window,
)
from candlemill.operators.market import sector_returns
from candlemill.operators.returns import daily_returns, turnover
from candlemill.schemas import BAR_KEY
from candlemill.settings import BARS_PER_YEAR
from candlemill.sources.scratch import materialize


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    close, date = col("close"), col("date")
    # The minimum of this struct is the largest drawdown, with ties broken by earliest date.
    drawdown = struct((close / col("peak") - 1).alias("change"), "date", "peak")
    worst = col("worst")
    has_drawdown = worst["change"] < 0
    at_peak_level = has_drawdown & (close >= worst["peak"])
    return (
        bars.withColumn("peak", F.max(close).over(expanding_window()))
        .withColumn("worst", F.min(drawdown).over(ticker_window()))
        .groupBy("ticker")
        .agg(
            F.abs(F.min(worst["change"])).alias("max_drawdown"),
            F.min(when(at_peak_level, date)).alias("peak_date"),
            F.min(when(has_drawdown, worst["date"])).alias("trough_date"),
            F.min(when(at_peak_level & (date > worst["date"]), date)).alias(
                "recovery_date"
            ),
        )
    )


def value_at_risk(
    bars: DataFrame, confidence: int = 95, min_returns: int = 20
) -> DataFrame:
    """Compute historical one-day value at risk and expected shortfall per ticker and year."""
    daily_return = col("log_return")
    year_window = Window.partitionBy("ticker", "trade_year")
    tail_size = ceil(count("*").over(year_window) * (100 - confidence) / 100)
    tail_loss = when(
        row_number().over(year_window.orderBy(daily_return)) <= tail_size,
        0 - daily_return,
    )
    historical_var = F.min("tail_loss")
    # Floating-point error can put the mean of identical losses just below the VaR.
    shortfall = greatest(avg("tail_loss"), historical_var)
    return (
        daily_returns(bars)
        .withColumn("trade_year", year("date"))
        .withColumn("tail_loss", tail_loss)
        .groupBy("ticker", "trade_year")
        .agg(
            count("*").alias("n_returns"),
            historical_var.alias(f"var_{confidence}"),
            shortfall.alias(f"shortfall_{confidence}"),
            (stddev_samp(daily_return) * math.sqrt(BARS_PER_YEAR)).alias("volatility"),
        )
        .filter(col("n_returns") >= min_returns)
    )


def rolling_beta(bars: DataFrame, window_size: int = 60) -> DataFrame:
    """Compute each ticker's rolling beta and correlation against the equal-weighted market."""
    returns = daily_returns(repartition_by_ticker(bars))
    # Safe to broadcast: one row per date, regardless of the number of tickers.
    market = broadcast(
        returns.groupBy("date").agg(avg("log_return").alias("market_return"))
    )
    joined = returns.join(market, "date").withColumn("number", bar_number())
    rolling = RollingStats()
    moments = {
        "covariance": rolling.covariance("log_return", "market_return", window_size),
        "own_spread": rolling.deviation("log_return", window_size),
        "market_spread": rolling.deviation("market_return", window_size),
    }
    cov_over_market_stddev = try_divide("covariance", "market_spread")
    return (
        rolling.add(joined, moments)
        .filter(col("number") >= window_size)
        .select(
            *BAR_KEY,
            try_divide(cov_over_market_stddev, "market_spread").alias("beta"),
            try_divide(cov_over_market_stddev, "own_spread").alias("correlation"),
        )
    )


def _correlation_matrix(
    series: DataFrame, key_col: str, value_col: str, min_days: int
) -> DataFrame:
    """Compute the upper triangle for a small set of daily series, using each pair's common dates."""
    series = materialize(series.select("date", key_col, value_col))
    left_key = f"{key_col}_a"
    right_key = f"{key_col}_b"
    return (
        series.toDF("date", left_key, "x")
        .join(series.toDF("date", right_key, "y"), "date")
        .filter(col(left_key) < col(right_key))
        .groupBy(left_key, right_key)
        .agg(
            count("*").alias("n_days"),
            covar_samp("x", "y").alias("covariance"),
            pearson("x", "y").alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )


def sector_correlation(
    bars: DataFrame, sector_map: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute the correlation matrix of the sectors' daily mean returns."""
    returns = sector_returns(bars, sector_map)
    return _correlation_matrix(returns, "sector", "mean_return", min_days).drop(
        "covariance"
    )


def top_traded_correlation(
    bars: DataFrame, n_tickers: int = 50, min_days: int = 30
) -> DataFrame:
    """Compute the covariance and correlation matrices of the top ``n_tickers`` by turnover."""
    ticker_turnover = bars.groupBy("ticker").agg(
        sum_or_zero(turnover()).alias("turnover")
    )
    top_tickers = ticker_turnover.orderBy(desc("turnover"), "ticker").take(n_tickers)
    returns = daily_returns(
        bars.filter(col("ticker").isin([row.ticker for row in top_tickers]))
    )
    return _correlation_matrix(returns, "ticker", "log_return", min_days)
