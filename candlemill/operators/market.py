"""Market-wide and sector-level analytics.

Groups keyed by day or sector grow with the number of tickers, so their size is unbounded. Windows
over these groups run only after an aggregation or top-k has reduced them, or on range partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    grouping,
    isnotnull,
    lag,
    month,
    row_number,
    when,
    year,
)

from candlemill.functions.numeric import log_ratio, fraction_where
from candlemill.functions.text import sector_or_unknown
from candlemill.operators.feed import with_mapped_sector
from candlemill.operators.ordering import number_rows
from candlemill.operators.returns import (
    close_at_month_offset,
    daily_returns,
    month_end_closes,
)
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize


def market_breadth(silver: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, advance-decline line and share above the 50-bar SMA."""
    log_return = col("log_return")
    daily_df = silver.groupBy("date").agg(
        count("*").alias("n_tickers"),
        count_if(log_return > 0).alias("n_up"),
        count_if(log_return < 0).alias("n_down"),
        count_if(log_return == 0).alias("n_flat"),
        fraction_where(col("close") > col("sma_50")).alias("share_above_sma_50"),
    )
    advance_decline = F.sum(col("n_up") - col("n_down")).over(Window.orderBy("date"))
    return daily_df.select(
        *daily_df.columns[:-1],
        advance_decline.alias("advance_decline_line"),
        "share_above_sma_50"
    )


def top_movers(silver: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Spark limits to ``places`` before the shuffle."""
    log_return = col("log_return")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(log_return).desc(), "ticker"
    )
    return (
        silver.filter(log_return != 0)
        .withColumn("side", when(log_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("date", "side", "place", "ticker", "close", log_return)
    )


def _rank_volatility_counts(value_counts: DataFrame) -> DataFrame:
    """Replace ``count``, the number of bars at each volatility value, with ranks and percentile."""

    def cumulative_count(frame_end: int, *group_cols: str) -> Column:
        window = Window.partitionBy(*group_cols).orderBy("volatility_30d")
        return F.sum("count").over(
            window.rangeBetween(Window.unboundedPreceding, frame_end)
        )

    def rank(*group_cols: str) -> Column:
        total_count = cumulative_count(Window.unboundedFollowing, *group_cols)
        return 1 + total_count - cumulative_count(Window.currentRow, *group_cols)

    n_at_or_below = cumulative_count(Window.currentRow, "date")
    rank_cols = {
        "market_rank": rank("date"),
        "sector_rank": rank("date", "sector"),
        "market_percentile": n_at_or_below
        / cumulative_count(Window.unboundedFollowing, "date"),
    }
    return value_counts.withColumns(rank_cols).drop("count")


def volatility_ranks(silver: DataFrame) -> DataFrame:
    """Rank each day's rows by volatility, both market-wide and within each sector.

    Ranks are computed on value counts and joined back. Stored volatility is rounded, so its daily
    cardinality is limited regardless of the number of tickers.
    """
    volatility_df = materialize(
        silver.filter(isnotnull("volatility_30d")).select(
            *BAR_KEY, sector_or_unknown().alias("sector"), "volatility_30d"
        )
    )
    join_keys = ["date", "sector", "volatility_30d"]
    ranks = _rank_volatility_counts(volatility_df.groupBy(join_keys).count())
    return volatility_df.join(ranks, join_keys).select("ticker", *ranks.columns)


def sector_returns(bars: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Compute the daily equal-weighted mean log return of each mapped sector."""
    returns = with_mapped_sector(daily_returns(bars), sector_map)
    return returns.groupBy("sector", "date").agg(
        count("*").alias("n_tickers"), avg("log_return").alias("mean_return")
    )


def sector_index(
    bars: DataFrame, sector_map: DataFrame, base: float = 100.0
) -> DataFrame:
    """Compound daily sector returns into an index starting from ``base``."""
    growth = exp(
        F.sum("mean_return").over(Window.partitionBy("sector").orderBy("date"))
    )
    return sector_returns(bars, sector_map).withColumn("index_level", base * growth)


def sector_rotation(bars: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Rank sectors monthly by exact median ticker return and include the previous month's rank."""
    monthly_returns = (
        month_end_closes(bars)
        .withColumn("month_return", col("close") / close_at_month_offset(-1) - 1)
        .filter(isnotnull("month_return"))
        .drop("close")
    )
    group_cols = ["sector", "month_start"]
    enriched_df = with_mapped_sector(monthly_returns, sector_map)
    ranked_df = number_rows(enriched_df, group_cols, ["month_return", "ticker"])
    is_median_row = F.abs(2 * col("position") - col("group_size") - 1) <= 1
    medians = (
        ranked_df.filter(is_median_row)
        .groupBy(group_cols)
        .agg(
            F.max("group_size").alias("n_tickers"),
            avg("month_return").alias("median_return"),
        )
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("median_return"), "sector"
    )
    sector_window = Window.partitionBy("sector").orderBy("month_start")
    is_consecutive = lag("month_start").over(sector_window) == add_months(
        "month_start", -1
    )
    return medians.withColumn("sector_rank", row_number().over(rank_window)).withColumn(
        "previous_rank", when(is_consecutive, lag("sector_rank").over(sector_window))
    )


def momentum_quintiles(bars: DataFrame, months: int = 6) -> DataFrame:
    """Summarize monthly quintiles of momentum over ``months``, with the mean next-month return."""
    momentum_df = month_end_closes(bars).select(
        "ticker",
        "month_start",
        (col("close") / close_at_month_offset(-months)).alias("momentum"),
        log_ratio(close_at_month_offset(1), "close").alias("next_return"),
    )
    ranked_df = number_rows(
        momentum_df.dropna(subset="momentum"), ["month_start"], ["momentum", "ticker"]
    )
    quintile_index = call_function("div", 5 * (col("position") - 1), col("group_size"))
    return ranked_df.groupBy(
        "month_start", (quintile_index + 1).cast("int").alias("quintile")
    ).agg(
        count("*").alias("n_tickers"),
        avg("momentum").alias("mean_momentum"),
        count("next_return").alias("n_next"),
        avg("next_return").alias("mean_next_return"),
    )


def turnover_rollup(bars: DataFrame) -> DataFrame:
    """Aggregate traded volume and value by sector, year and month, with subtotals at every grain.

    Pre-aggregating by ticker and month leaves about 20 times fewer rows for the rollup to expand.
    """
    dimensions = {
        "sector": sector_or_unknown(),
        "trade_year": year("date"),
        "trade_month": month("date"),
    }
    monthly_totals = (
        bars.filter(col("volume") >= 0)
        .withColumns(dimensions)
        .groupBy("ticker", *dimensions)
        .agg(
            count("*").alias("n_bars"),
            F.sum("volume").alias("volume"),
            F.sum(col("close") * col("volume")).alias("turnover"),
        )
    )
    grain = (
        when(grouping("sector") == 1, "all")
        .when(grouping("trade_year") == 1, "sector")
        .when(grouping("trade_month") == 1, "year")
        .otherwise("month")
    )
    totals = monthly_totals.rollup(*dimensions).agg(
        grain.alias("grain"),
        F.sum("n_bars").alias("n_bars"),
        count_distinct("ticker").alias("n_tickers"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
    )
    return totals.select(
        "grain", *dimensions, "n_bars", "n_tickers", "volume", "turnover"
    )
