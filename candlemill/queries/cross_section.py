"""Cross-sectional market and sector queries."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import market
from candlemill.queries.dataset import Dataset
from candlemill.sources.catalog import publish_table


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners, the advance-decline line and the share in an uptrend."""
    return market.market_breadth(Dataset(spark, data_dir).usable_silver())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return market.top_movers(Dataset(spark, data_dir).usable_silver())


def volatility_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by volatility each day, market-wide and within their sector."""
    return market.volatility_ranks(Dataset(spark, data_dir).usable_silver("sector"))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table with a daily equal-weight index for each sector."""
    data = Dataset(spark, data_dir)
    index = market.sector_index(data.usable_bars(), data.table("sector_map"))
    return publish_table(index, "mart_sector_index", data.work_path("sector_index"))


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by median return each month and include the previous month's rank."""
    data = Dataset(spark, data_dir)
    return market.sector_rotation(data.usable_bars(), data.table("sector_map"))


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month performance for each six-month momentum quintile."""
    return market.momentum_quintiles(Dataset(spark, data_dir).usable_bars())


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded value by sector, year and month, with subtotals."""
    return market.turnover_rollup(
        Dataset(spark, data_dir).usable_bars("volume", "sector")
    )
