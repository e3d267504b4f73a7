"""Return series derived from usable bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, isnotnull, max_by, trunc, when, year

from candlemill.functions.series import log_return, ticker_window


def daily_returns(bars: DataFrame) -> DataFrame:
    """Add an unrounded ``log_return`` column and drop each ticker's first bar."""
    return bars.withColumn("log_return", log_return()).filter(isnotnull("log_return"))


def month_end_closes(bars: DataFrame) -> DataFrame:
    """Return each ticker's last close for every calendar month in which it has a bar."""
    month = trunc("date", "month").alias("month_start")
    return bars.groupBy("ticker", month).agg(max_by("close", "date").alias("close"))


def close_at_month_offset(months: int) -> Column:
    """Given month-end closes, return the close exactly ``months`` later (earlier if negative)."""
    month_window = ticker_window().orderBy(
        12 * year("month_start") + F.month("month_start")
    )
    return first("close").over(month_window.rangeBetween(months, months))


def turnover() -> Column:
    """Return a bar's traded value (close * volume), or null if its volume is not positive."""
    return when(col("volume") > 0, col("close") * col("volume"))
