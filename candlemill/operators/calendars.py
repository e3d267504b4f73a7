"""Calendar operations on usable bars. Trading calendar size is independent of the ticker count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from candlemill.functions.series import lead_bars, lag_bars, ticker_window
from candlemill.schemas import BAR_KEY


def fill_calendar(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close over every trading day from its first bar to its last."""
    valid_until = coalesce(date_sub(lead_bars("date"), 1), "date")
    days = bars.withColumn("until", valid_until).select(
        "ticker",
        explode(sequence("date", "until")).alias("trade_date"),
        "close",
        col("date").alias("source_date"),
    )
    open_days = days.join(broadcast(trading_days), "trade_date", "left_semi")
    is_filled = col("source_date") < col("trade_date")
    return open_days.select(*days.columns, is_filled.alias("filled"))


def calendar_gaps(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between consecutive bars of each ticker."""
    return (
        fill_calendar(bars, trading_days)
        .filter("filled")
        .groupBy("ticker", "source_date")
        .agg(
            F.min("trade_date").alias("gap_start"),
            F.max("trade_date").alias("gap_end"),
            count("*").alias("n_missing"),
        )
        .drop("source_date")
    )


def find_closed_day_bars(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find bars that fall on non-trading days within the calendar's date range."""
    start_date, end_date = (
        trading_days.agg(agg_fn("trade_date")).scalar() for agg_fn in (F.min, F.max)
    )
    open_days = broadcast(trading_days.toDF("date"))
    bars_in_range = bars.filter(col("date").between(start_date, end_date))
    return bars_in_range.join(open_days, "date", "left_anti").select(bars.columns)


def daily_coverage(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Compute the number and fraction of listed tickers that have a bar on each trading day.

    A ticker counts as listed from its first bar to its last. The number listed is a running sum
    of listings minus delistings, computed over one row per calendar day.
    """
    boundary_flags = {
        "first": lag_bars("date").isNull(),
        "last": lead_bars("date").isNull(),
    }
    flagged_bars = bars.withColumns(boundary_flags).withColumnRenamed(
        "date", "trade_date"
    )
    daily_counts = flagged_bars.groupBy("trade_date").agg(
        count("*").alias("n_present"),
        count_if("first").alias("n_listed"),
        count_if("last").alias("n_delisted"),
    )
    net_listed = F.sum(col("n_listed") - col("n_delisted")).over(
        Window.orderBy("trade_date")
    )
    return (
        daily_counts.join(
            trading_days.withColumn("open", lit(True)), "trade_date", "full"
        )
        .fillna(0)
        .withColumn("n_expected", net_listed + col("n_delisted"))
        .filter("open")
        .select("trade_date", "n_expected", "n_present")
        .withColumn("coverage", try_divide("n_present", "n_expected"))
    )


def period_bars(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars by ``week`` (starting Monday), ``month``, ``quarter`` or ``year``."""
    period_keys = [
        struct(lit(period).alias("period"), trunc("date", period).alias("period_start"))
        for period in periods
    ]
    return (
        bars.select("*", inline(array(*period_keys)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            min_by("open", when(isnotnull("open"), col("date"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            F.sum(when(col("volume") >= 0, col("volume"))).alias("volume"),
            count("*").alias("n_bars"),
        )
    )


def trailing_returns(
    bars: DataFrame, lookbacks: tuple[int, ...] = (7, 30, 365)
) -> DataFrame:
    """For each lookback, compute the return since the latest bar at least that many days earlier."""
    day_window = ticker_window().orderBy("day")

    def trailing_return(days: int) -> Column:
        base_close = last("close").over(
            day_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return (col("close") / base_close - 1).alias(f"return_{days}d")

    return bars.withColumn("day", unix_date("date")).select(
        *BAR_KEY, *map(trailing_return, lookbacks)
    )


def year_high_low(bars: DataFrame, lookback_days: int = 364) -> DataFrame:
    """Compute the rolling high and low close over ``lookback_days`` and flag new highs and lows.

    A sliding window would re-aggregate a year of rows for every bar. It is much cheaper to collect
    each ticker's closes into one array, with at most one value per calendar day, and scan a slice.
    """
    day_window = ticker_window().orderBy(unix_date("date"))
    n_expired = count("*").over(
        day_window.rangeBetween(Window.unboundedPreceding, -lookback_days - 1)
    )
    series = (
        bars.withColumn("n_expired", n_expired.cast("int"))
        .groupBy("ticker")
        .agg(
            sort_array(collect_list(struct("date", "close", "n_expired"))).alias("bars")
        )
    )
    exploded = series.withColumn("closes", col("bars.close")).select(
        "ticker", "closes", posexplode("bars").alias("n_earlier", "bar")
    )
    close = col("bar.close")
    offset = col("bar.n_expired")
    prior_closes = F.slice("closes", offset + 1, col("n_earlier") - offset)
    prior_high = array_max(prior_closes)
    prior_low = array_min(prior_closes)
    return exploded.select(
        "ticker",
        "bar.date",
        greatest(prior_high, close).alias("year_high"),
        least(prior_low, close).alias("year_low"),
        coalesce(close > prior_high, lit(False)).alias("new_high"),
        coalesce(close < prior_low, lit(False)).alias("new_low"),
    )
