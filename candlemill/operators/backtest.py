"""Backtest of a market-wide trend-following portfolio with monthly rebalancing."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    last,
    lit,
    posexplode,
    product,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from candlemill.functions.series import (
    lead_bars,
    ordered_ticker_window,
    lag_bars,
    repartition_by_ticker,
)
from candlemill.sources.scratch import materialize


def _expanding_daily_window() -> WindowSpec:
    """Return an unpartitioned expanding window by date, for tables with one row per day."""
    return Window.orderBy("date")


def backtest_trend_portfolio(
    bars: DataFrame, trading_days: DataFrame, cost_rate: float = 0.001
) -> DataFrame:
    """Compute ``value``, ``turnover`` and ``n_holdings`` per trading day in the bars' date range.

    ``bars`` must have ``close``, ``sma_50`` and the ``price`` used for execution and valuation. The
    portfolio starts with 1 unit of cash. On each month's first trading day it is rebalanced to
    equal weights across the tickers that have a bar that day and whose previous bar closed above
    its ``sma_50``. Transaction costs are ``cost_rate`` times turnover. Prices are forward-filled
    for holdings without a new bar.

    Weights do not depend on portfolio value, so tickers and months are processed in parallel.
    Only the final compounding step is sequential, over one row per day.
    """
    bars = materialize(bars.select("ticker", "date", "close", "sma_50", "price"))
    # Safe to broadcast: one row per calendar day.
    calendar = broadcast(materialize(_build_session_calendar(bars, trading_days)))
    positions = materialize(_compute_positions(bars, calendar))
    totals = positions.groupBy("date").agg(
        count_if("picked").alias("n_picked"),
        count("growth").alias("n_held"),
        F.sum("growth").alias("total_growth"),
    )
    target_weight = when(col("picked"), 1 / col("n_picked")).otherwise(0.0)
    current_weight = coalesce(col("growth") / col("total_growth"), lit(0.0))
    trades = positions.filter("rebalances").join(broadcast(totals), "date")
    turnover = trades.groupBy("date").agg(
        F.sum(F.abs(target_weight - current_weight)).alias("turnover")
    )

    is_rebalance_day = col("rebalances")
    growth = coalesce(try_divide("total_growth", "n_held"), lit(1.0))
    net_growth = when(
        is_rebalance_day, growth * (1 - cost_rate * col("turnover"))
    ).otherwise(1.0)
    value = product(net_growth).over(_expanding_daily_window()) * when(
        is_rebalance_day, 1.0
    ).otherwise(growth)
    return (
        calendar.filter("is_open")
        .join(totals.join(turnover, "date", "left"), "date", "left")
        .fillna(0, ["turnover", "n_picked", "n_held"])
        .select(
            col("date").alias("trade_date"),
            value.alias("value"),
            "turnover",
            when(is_rebalance_day, col("n_picked"))
            .otherwise(col("n_held"))
            .alias("n_holdings"),
        )
    )


def _build_session_calendar(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Map each date in the bars' range to the index of the first ``session`` on or after it."""
    date_range = bars.agg(sequence(F.min("date"), F.max("date")).alias("days"))
    open_days = trading_days.select(
        col("trade_date").alias("date"), lit(True).alias("is_open")
    )
    days = date_range.select(explode("days").alias("date")).join(
        open_days.distinct(), "date", "left"
    )
    month_window = Window.partitionBy(trunc("date", "month")).orderBy("date")
    return days.fillna(False, "is_open").withColumns(
        {
            "session": count_if("is_open").over(_expanding_daily_window())
            - col("is_open").cast("long"),
            "n_sessions": count_if("is_open").over(Window.partitionBy()),
            "rebalances": col("is_open")
            & (count_if("is_open").over(month_window) == 1),
        }
    )


def _compute_positions(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per trading day for each selected or already held ticker.

    ``picked`` flags tickers selected that day. ``growth`` is an existing holding's price relative
    to its price at the previous rebalance.
    """
    session = col("session")
    next_session = coalesce(lead_bars("session"), "n_sessions")
    is_trending = col("is_open") & lag_bars(col("close") > col("sma_50"))
    quotes = (
        repartition_by_ticker(bars.join(calendar, "date"))
        .withColumns({"until": next_session, "trending": is_trending})
        .filter(session < col("until"))
        .select(
            "ticker",
            "price",
            "trending",
            posexplode(sequence(session, col("until") - 1)).alias("age", "session"),
        )
        .join(
            calendar.filter("is_open").select("session", "date", "rebalances"),
            "session",
        )
    )
    is_selected = (col("rebalances") & col("trending") & (col("age") == 0)).eqNullSafe(
        True
    )
    trade = when(
        col("rebalances"), struct(when(is_selected, col("price")).alias("price"))
    )
    preceding_window = ordered_ticker_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    growth = (
        col("price") / last(trade, ignorenulls=True).over(preceding_window)["price"]
    )
    positions = quotes.select(
        "date", "rebalances", is_selected.alias("picked"), growth.alias("growth")
    )
    return positions.filter(col("picked") | isnotnull("growth"))
