"""Recursive indicators over usable bars, where each value depends on the previous one.

Window functions cannot reference their own output, so each ticker's series is processed as a
whole. A series has at most one bar per calendar day, which bounds its size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from candlemill.functions.recurrence import smooth
from candlemill.functions.series import lag_bars
from candlemill.operators.indicators import gain_and_loss, relative_strength
from candlemill.schemas import BAR_KEY, DATE, DOUBLE, STRING, schema


def ema_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line."""
    indicator_fields = dict.fromkeys(
        [f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal"], DOUBLE
    )
    output_schema = schema(ticker=STRING, date=DATE, **indicator_fields)

    def compute_macd(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        close = series["close"].to_numpy()
        fast_ema = smooth(close, 2 / (fast + 1))
        slow_ema = smooth(close, 2 / (slow + 1))
        macd = fast_ema - slow_ema
        values = [fast_ema, slow_ema, macd, smooth(macd, 2 / (signal + 1))]
        return pa.table(
            [series["ticker"], series["date"], *values], names=output_schema.names
        )

    return (
        bars.select(*BAR_KEY, "close")
        .groupBy("ticker")
        .applyInArrow(compute_macd, output_schema)
    )


def wilder_rsi_atr(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI and average true range once ``period`` price changes are available."""
    price_cols = ("high", "low", "close", "previous_close")
    change_exprs = {
        **gain_and_loss(col("close"), col("previous_close")),
        "true_range": greatest(*price_cols) - least(*price_cols),
    }
    change_cols = list(change_exprs)
    changes = (
        bars.withColumn("previous_close", lag_bars("close"))
        .filter(isnotnull("previous_close"))
        .withColumns(change_exprs)
        .select(*BAR_KEY, *change_cols)
    )

    def apply_wilder_smoothing(series: pa.Table) -> pa.Table:
        if series.num_rows < period:
            return series.slice(0, 0)
        series = series.sort_by("date")
        result = series.select(BAR_KEY).slice(period - 1)
        for name in change_cols:
            values = series[name].to_numpy()
            seeded = np.concatenate([[values[:period].mean()], values[period:]])
            result = result.append_column(name, [smooth(seeded, 1 / period)])
        return result

    return (
        changes.groupBy("ticker")
        .applyInArrow(apply_wilder_smoothing, changes.schema.toNullable())
        .select(
            *BAR_KEY,
            relative_strength(col("gain"), col("loss")).alias("wilder_rsi"),
            col("true_range").alias(f"atr_{period}"),
        )
    )


def price_swings(bars: DataFrame, reversal: float = 0.2) -> DataFrame:
    """Find peaks and troughs confirmed by an opposite price move of more than ``reversal``.

    Each series starts in an uptrend. The confirming bar is the initial extreme of the new trend.
    """

    def build_state(is_uptrend: Column, extreme: Column, swings: Column) -> Column:
        return struct(
            is_uptrend.alias("rising"), extreme.alias("extreme"), swings.alias("turns")
        )

    def update_state(state: Column, bar: Column) -> Column:
        is_uptrend = state["rising"]
        extreme = state["extreme"]
        swings = state["turns"]
        close = bar["close"]
        extreme_close = extreme["close"]
        is_new_extreme = when(is_uptrend, close > extreme_close).otherwise(
            close < extreme_close
        )
        is_reversal = when(
            is_uptrend, close < (1 - reversal) * extreme_close
        ).otherwise(close > (1 + reversal) * extreme_close)
        swing = struct(
            extreme["date"].alias("date"),
            when(is_uptrend, "peak").otherwise("trough").alias("kind"),
            extreme_close.alias("close"),
            bar["date"].alias("confirmed_date"),
        )
        return (
            when(is_new_extreme, build_state(is_uptrend, bar, swings))
            .when(
                is_reversal, build_state(~is_uptrend, bar, concat(swings, array(swing)))
            )
            .otherwise(state)
        )

    swing_type = "struct<date:date, kind:string, close:double, confirmed_date:date>"
    empty_swings = array().cast(f"array<{swing_type}>")
    initial_state = build_state(lit(True), get("bars", 0), empty_swings)
    series = bars.groupBy("ticker").agg(
        sort_array(collect_list(struct("date", "close"))).alias("bars")
    )
    return series.select(
        "ticker", inline(aggregate("bars", initial_state, update_state)["turns"])
    )
