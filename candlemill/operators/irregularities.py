"""Detect per-ticker anomalies in bars that pass the static validation rules."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    median,
    try_divide,
    when,
)

from candlemill.functions.numeric import log_ratio
from candlemill.functions.series import (
    bar_number,
    lead_bars,
    ordered_ticker_window,
    lag_bars,
    run_number,
    ticker_window,
)
from candlemill.operators.returns import daily_returns
from candlemill.schemas import BAR_KEY


def stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of bars with an unchanged close, which indicate a trading halt or stale data."""
    return (
        bars.withColumn("run", run_number("close"))
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_bars"),
            F.min("close").alias("close"),
            count_if(col("volume") == 0).alias("n_zero_volume"),
        )
        .filter(col("n_bars") >= min_bars)
        .drop("run")
    )


def return_outliers(
    bars: DataFrame, max_score: float = 10.0, min_returns: int = 30
) -> DataFrame:
    """Find returns more than ``max_score`` median absolute deviations from the ticker's median.

    Medians are used because the outliers would distort the mean and standard deviation.
    """
    deviation = col("log_return") - median("log_return").over(ticker_window())
    score = try_divide("distance", median(F.abs("distance")).over(ticker_window()))
    return (
        daily_returns(bars)
        .withColumns(
            {"distance": deviation, "n_returns": count("*").over(ticker_window())}
        )
        .filter(col("n_returns") >= min_returns)
        .select(*BAR_KEY, "close", "log_return", score.alias("score"))
        .filter(F.abs("score") > max_score)
    )


def find_unit_errors(
    bars: DataFrame, unit_factor: float = 100.0, tolerance: float = 2.0
) -> DataFrame:
    """Find isolated bars in the wrong unit (e.g. cents for dollars) and suggest a corrected close.

    A close is flagged if multiplying or dividing it by ``unit_factor`` brings it within a factor of
    ``tolerance`` of both adjacent closes. Splits and crashes are not flagged, because the price
    stays at its new level.
    """

    def is_within_tolerance(candidate: Column) -> Column:
        distances = (
            F.abs(log_ratio(candidate, name))
            for name in ("previous_close", "next_close")
        )
        return greatest(*distances) < math.log(tolerance)

    adjacent_closes = {
        "previous_close": lag_bars("close"),
        "next_close": lead_bars("close"),
    }
    scaled_down = col("close") / unit_factor
    scaled_up = col("close") * unit_factor
    likely_close = when(is_within_tolerance(scaled_down), scaled_down).when(
        is_within_tolerance(scaled_up), scaled_up
    )
    checked_df = bars.withColumns(adjacent_closes).withColumn(
        "likely_close", likely_close
    )
    return checked_df.select(
        *BAR_KEY, "close", *adjacent_closes, "likely_close"
    ).dropna()


def volume_spikes(
    bars: DataFrame, lookback: int = 20, multiplier: float = 4.0
) -> DataFrame:
    """Find bars with volume above ``multiplier`` times the mean of the prior ``lookback`` bars."""
    volume = col("volume")
    avg_volume = col("avg_volume")
    trailing_mean = avg(volume).over(ordered_ticker_window().rowsBetween(-lookback, -1))
    return (
        bars.filter(volume >= 0)
        .withColumn("avg_volume", when(bar_number() > lookback, trailing_mean))
        .filter((avg_volume > 0) & (volume > multiplier * avg_volume))
        .select(*BAR_KEY, volume, avg_volume, (volume / avg_volume).alias("ratio"))
    )
