"""Windows over one ticker's bars in date order.

Use them on deduplicated bars only. A series then has at most one row per calendar day, so its
size is bounded by the date range regardless of how many raw rows the ticker had.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count_if, lag, lead, row_number

from candlemill.functions.numeric import log_ratio
from candlemill.session import get_shuffle_partitions
from candlemill.sources.folders import largest_stored_bytes

# Bars take about 20x their stored size in memory while a task sorts them for windows and a write.
_STORED_BYTES_PER_TASK = 20 << 20


def repartition_by_ticker(bars: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition by ticker into the session's shuffle partitions, or more if the input is large.

    Adaptive query execution coalesces partitions by size, which leaves cores idle in stages whose
    cost is not driven by size, such as rolling windows or writing a file per ticker. It does not
    split partitions either, so the count is doubled until a task can sort its series in memory.
    The count stays a multiple of the session's, so each task still writes to one ticker bucket.

    Pass ``like`` to derive the count from another DataFrame, so that the two are co-partitioned
    and can be joined without a shuffle.
    """
    n_bytes = largest_stored_bytes(bars if like is None else like)
    n_partitions = get_shuffle_partitions(bars.sparkSession)
    while n_partitions * _STORED_BYTES_PER_TASK < n_bytes:
        n_partitions *= 2
    return bars.repartition(n_partitions, "ticker")


def ticker_window() -> WindowSpec:
    """Return an unordered window partitioned by ticker."""
    return Window.partitionBy("ticker")


def ordered_ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date, nulls first."""
    return ticker_window().orderBy("date")


def trailing_window(length: int) -> WindowSpec:
    """Return a window over the current bar and up to ``length - 1`` preceding bars."""
    return ordered_ticker_window().rowsBetween(1 - length, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window over the current bar and all preceding bars."""
    return ordered_ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def bar_number() -> Column:
    """Return the 1-based row number of the bar within its series."""
    return row_number().over(ordered_ticker_window())


def lag_bars(value: Column | str, offset: int = 1) -> Column:
    """Return ``value`` from ``offset`` bars earlier."""
    return lag(value, offset).over(ordered_ticker_window())


def lead_bars(value: Column | str, offset: int = 1) -> Column:
    """Return ``value`` from ``offset`` bars later."""
    return lead(value, offset).over(ordered_ticker_window())


def log_return() -> Column:
    """Compute the close-to-close log return."""
    return log_ratio("close", lag_bars("close"))


def run_number(col_name: str) -> Column:
    """Return a run ID shared by consecutive bars that have the same value in the column."""
    return count_if(~col(col_name).eqNullSafe(lag_bars(col_name))).over(
        expanding_window()
    )
