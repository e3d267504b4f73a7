"""Trading signals and their forward returns, computed from usable silver rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    product,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from candlemill.functions.numeric import log_ratio, fraction_where
from candlemill.functions.series import bar_number, lead_bars, lag_bars, run_number
from candlemill.schemas import BAR_KEY

OVERBOUGHT_RSI = 70
OVERSOLD_RSI = 30


def _trend() -> Column:
    """Return ``up`` if the short SMA is above the long SMA, ``down`` if below, null if equal."""
    short_sma = col("sma_20")
    long_sma = col("sma_50")
    return when(short_sma > long_sma, "up").when(short_sma < long_sma, "down")


def _rsi_zone() -> Column:
    """Classify RSI as ``overbought`` or ``oversold``; null between the thresholds."""
    rsi = col("rsi_14")
    return when(rsi >= OVERBOUGHT_RSI, "overbought").when(
        rsi <= OVERSOLD_RSI, "oversold"
    )


def screener(silver: DataFrame) -> DataFrame:
    """Return each ticker's latest row with its trend, RSI zone and Bollinger Band position."""
    return (
        silver.withColumn("newest", lead_bars("date").isNull())
        .filter("newest")
        .select(
            *BAR_KEY,
            "close",
            "rsi_14",
            "volatility_30d",
            _trend().otherwise("flat").alias("trend"),
            _rsi_zone().otherwise("neutral").alias("rsi_zone"),
            try_divide(col("close") - col("bb_lower"), "bb_width").alias(
                "band_position"
            ),
        )
    )


def sma_crossovers(silver: DataFrame) -> DataFrame:
    """Find rows where the short SMA crosses the long SMA; touching alone does not count."""
    direction = col("direction")
    return (
        silver.withColumn("direction", _trend())
        .filter(direction.isNotNull())
        .withColumn("crossed", direction != lag_bars(direction))
        .filter("crossed")
        .select(*BAR_KEY, direction, "close", "sma_20", "sma_50")
    )


def bollinger_breakouts(silver: DataFrame) -> DataFrame:
    """Return the first row of each run of closes above the upper band or below the lower band."""
    close, side = col("close"), col("side")
    breakout_side = when(close > col("bb_upper"), "above").when(
        close < col("bb_lower"), "below"
    )
    band = when(side == "above", col("bb_upper")).otherwise(col("bb_lower"))
    return (
        silver.withColumn("side", when(col("bb_width") != 0, breakout_side))
        .withColumn("entered", side.isNotNull() & ~side.eqNullSafe(lag_bars(side)))
        .filter("entered")
        .select(*BAR_KEY, side, close, band.alias("band"))
    )


def bollinger_squeezes(
    silver: DataFrame, lookback: int = 125, horizon: int = 20
) -> DataFrame:
    """Find rows with narrower bands than all of the previous ``lookback`` rows.

    Each result includes the forward return over ``horizon`` rows. A ticker's band widths are
    collected into one array (at most one value per calendar day) and sliced, which is far cheaper
    than a sliding window for a long lookback.
    """
    series = (
        silver.filter(isnotnull("bb_width"))
        .groupBy("ticker")
        .agg(
            sort_array(collect_list(struct("date", "bb_width", "close"))).alias("rows")
        )
        .select("ticker", "rows.date", "rows.bb_width", "rows.close")
        .toDF("ticker", "dates", "widths", "closes")
    )
    index = col("place")
    forward_close = get("closes", index + horizon)
    return (
        series.select("*", posexplode("dates").alias("place", "date"))
        .filter(index >= lookback)
        .select(
            *BAR_KEY,
            get("widths", index).alias("bb_width"),
            array_min(F.slice("widths", index - lookback + 1, lookback)).alias(
                "previous_min"
            ),
            log_ratio(forward_close, get("closes", index)).alias("next_return"),
        )
        .filter(col("bb_width") < col("previous_min"))
    )


def rsi_episodes(silver: DataFrame, warm_up: int = 14) -> DataFrame:
    """Summarize overbought and oversold runs, skipping each ticker's first ``warm_up`` rows."""
    extreme_rsi = when(col("zone") == "overbought", F.max("rsi_14")).otherwise(
        F.min("rsi_14")
    )
    return (
        silver.withColumns(
            {"number": bar_number(), "newest": lead_bars("date").isNull()}
        )
        .filter(col("number") > warm_up)
        .withColumn("zone", _rsi_zone())
        .withColumn("run", run_number("zone"))
        .filter(isnotnull("zone"))
        .groupBy("ticker", "run", "zone")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_bars"),
            extreme_rsi.alias("extreme_rsi"),
            bool_or("newest").alias("ongoing"),
        )
        .select(
            "ticker",
            "start_date",
            "end_date",
            "zone",
            "n_bars",
            "extreme_rsi",
            "ongoing",
        )
    )


def rsi_forward_returns(
    silver: DataFrame, horizons: tuple[int, ...] = (1, 5, 20)
) -> DataFrame:
    """Aggregate forward returns by ten-point RSI bucket and horizon across all tickers."""
    rsi_bucket = least(10 * floor(col("rsi_14") / 10), lit(90)).cast("int")
    horizon_returns = [
        struct(
            lit(horizon).alias("horizon"),
            log_ratio(lead_bars("close", horizon), "close").alias("forward_return"),
        )
        for horizon in horizons
    ]
    forward_return = col("forward_return")
    return (
        silver.select(
            rsi_bucket.alias("rsi_band"), array(*horizon_returns).alias("outcomes")
        )
        .select("rsi_band", inline("outcomes"))
        .filter(forward_return.isNotNull())
        .groupBy("rsi_band", "horizon")
        .agg(
            count("*").alias("n_returns"),
            avg(forward_return).alias("mean_return"),
            stddev_samp(forward_return).alias("stddev_return"),
            fraction_where(forward_return > 0).alias("share_up"),
        )
    )


def crossover_rule_returns(silver: DataFrame) -> DataFrame:
    """Backtest holding only after an uptrend bar against buy-and-hold, ignoring trading costs."""
    is_uptrend = col("sma_20") > col("sma_50")
    in_position = col("held")
    positions = silver.withColumn("rising", is_uptrend).withColumns(
        {
            "held": lag_bars("rising"),
            "held_before": coalesce(lag_bars("rising", 2), lit(False)),
            "growth": col("close") / lag_bars("close"),
        }
    )
    return positions.groupBy("ticker").agg(
        count("*").alias("n_bars"),
        count_if(in_position).alias("n_held"),
        count_if(in_position & ~col("held_before")).alias("n_entries"),
        product(when(in_position, col("growth")).otherwise(1.0)).alias("rule_growth"),
        (max_by("close", "date") / min_by("close", "date")).alias("hold_growth"),
    )
