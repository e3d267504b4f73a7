"""Nearest-centroid sector classification from ticker returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    greatest,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from candlemill.functions.numeric import clip
from candlemill.functions.series import log_return, ticker_window
from candlemill.operators.keys import deduplicate_by_max
from candlemill.sources.scratch import materialize

# Sentinel day for each ticker's first bar, whose null return is filled with 0. This shared join
# key matches every ticker with every sector, even when they have no trading day in common.
_COMMON_DAY = -(2**31)


def _normalized_excess_returns(bars: DataFrame, min_bars: int) -> DataFrame:
    """Compute each ticker's excess returns over the market, outlier-clipped and L2-normalised."""
    return_col = col("move")
    mean_abs_return = avg(F.abs(clip(return_col, 0.2))).over(ticker_window())
    scaled = (
        bars.withColumns(
            {"move": log_return(), "n_bars": count("*").over(ticker_window())}
        )
        .filter(col("n_bars") >= min_bars)
        .select(
            "ticker",
            when(return_col.isNull(), _COMMON_DAY)
            .otherwise(unix_date("date"))
            .alias("day"),
            coalesce(
                clip(try_divide(return_col, mean_abs_return), 3.0), lit(0.0)
            ).alias("move"),
        )
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of tickers.
    market = broadcast(scaled.groupBy("day").agg(avg(return_col).alias("market_move")))
    excess_return = return_col - col("market_move")
    norm = sqrt(F.sum(excess_return * excess_return).over(ticker_window()))
    normalized_return = coalesce(try_divide(excess_return, norm), lit(0.0))
    return scaled.join(market, "day").select(
        "ticker", "day", normalized_return.alias("move")
    )


def classify_sectors(
    bars: DataFrame, sector_map: DataFrame, min_bars: int = 201
) -> DataFrame:
    """Assign each ticker to the sector whose summed returns have the highest cosine similarity.

    Centroids are leave-one-out: a ticker is excluded from its own sector to avoid label leakage.
    """
    labels = sector_map.select("ticker", col("sector").alias("map_sector"))
    returns = materialize(
        _normalized_excess_returns(bars, min_bars).join(labels, "ticker", "left")
    )
    sector_window = Window.partitionBy("sector")
    centroids = materialize(
        returns.filter(isnotnull("map_sector"))
        .groupBy(col("map_sector").alias("sector"), "day")
        .agg(F.sum("move").alias("sector_move"), count("*").alias("n_moves"))
        .withColumn("square", F.sum(F.pow("sector_move", 2)).over(sector_window))
        .withColumn("members", F.max("n_moves").over(sector_window))
    )
    is_member = equal_null("sector", "map_sector").cast("int")
    contribution = col("move") * is_member
    sector_sum = col("sector_move")
    peer_norm_sq = F.max("square") - F.sum(
        contribution * (2 * sector_sum - contribution)
    )
    cosine = F.sum(col("move") * (sector_sum - contribution)) / sqrt(
        greatest(peer_norm_sq, lit(1e-6))
    )
    scores = (
        returns.join(centroids, "day")
        .groupBy("ticker", "sector")
        .agg(
            F.round(cosine, 9).alias("cosine"),
            F.max(col("members") - is_member).alias("others"),
        )
        .filter(col("others") > 0)
    )
    best_matches = deduplicate_by_max(scores, ["ticker"], ["cosine", "others"])
    tickers = returns.filter(col("day") == _COMMON_DAY)
    return tickers.join(best_matches, "ticker", "left").select(
        "ticker", "map_sector", col("sector").alias("predicted_sector")
    )
