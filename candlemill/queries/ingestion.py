"""Provider feed ingestion, as individual steps and end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnotnull

from candlemill.functions.text import symbol_to_ticker, normalize_ticker
from candlemill.operators import feed
from candlemill.operators.cleaning import deduplicate, normalize
from candlemill.operators.feed_text import parse_lines
from candlemill.operators.profiles import ticker_profile
from candlemill.operators.revisions import unconfirmed_closes
from candlemill.plans.landing import ingest_lines, land_download
from candlemill.queries.dataset import Dataset
from candlemill.sources.landing import read_landing, overwrite_ticker_partitions
from candlemill.sources.raw_files import read_raw

_QUOTE_COLUMNS = ["ticker", "date", "close", "volume"]


def feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows in the download's date range, with nested numeric fields flattened."""
    return feed.flatten(Dataset(spark, data_dir).download().bars_in_range())


def price_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feed row's prices to the provider's adjusted close."""
    return feed.adjust_prices(feed.flatten(Dataset(spark, data_dir).table("feed_bars")))


def accepted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols accepted for ingestion, with their target ticker and sector."""
    return feed.accepted_symbols(Dataset(spark, data_dir).download())


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested symbols that failed or returned no data and should be retried."""
    outcomes = feed.symbol_outcomes(Dataset(spark, data_dir).download())
    return outcomes.filter(col("status") != "ok").select("symbol", "status")


def ingest_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and status per requested symbol, with success and failure totals."""
    return feed.summarize_ingestion(Dataset(spark, data_dir).download())


def feed_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the download to an empty landing directory and return the written bars."""
    data = Dataset(spark, data_dir)
    land_download(data.download(), data.work_path("raw"))
    return read_landing(spark, data.work_path("raw"))


def fetch_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the download and return the failure reason for each failed symbol."""
    data = Dataset(spark, data_dir)
    return land_download(data.download(), data.work_path("raw")).failed


def raw_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the raw bars from the download and profile each ticker in the landing directory."""
    data = Dataset(spark, data_dir)
    landing_path = data.work_path("raw")
    overwrite_ticker_partitions(data.table("raw_bars"), landing_path)
    result = land_download(data.download(), landing_path)
    succeeded = result.outcomes.filter(col("status") == "ok")
    refreshed_tickers = succeeded.select(
        normalize_ticker(symbol_to_ticker()).alias("landed"), "status"
    ).distinct()
    profile = ticker_profile(normalize(read_landing(spark, landing_path)))
    return profile.join(
        refreshed_tickers, equal_null("ticker", "landed"), "left"
    ).select("ticker", isnotnull("status").alias("refreshed"), *profile.columns[1:])


def feed_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write end-of-day text lines as typed bars or rejected records, and return their union."""
    data = Dataset(spark, data_dir)
    accepted, rejected = ingest_lines(
        data.table("feed_lines"), data.work_path("accepted"), data.work_path("rejected")
    )
    return accepted.unionByName(rejected.drop("line_text"), allowMissingColumns=True)


def text_feed_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day text feed closes that do not reconcile with the download, with reasons."""
    data = Dataset(spark, data_dir)
    text_quotes = deduplicate(
        parse_lines(data.table("feed_lines")).select(_QUOTE_COLUMNS)
    )
    feed_bars = feed.flatten(data.table("feed_bars")).withColumns(
        {"ticker": symbol_to_ticker(), "date": col("date").cast("date")}
    )
    download_quotes = deduplicate(feed_bars.select(_QUOTE_COLUMNS))
    failed_tickers = data.table("fetch_errors").select(
        symbol_to_ticker().alias("ticker")
    )
    return unconfirmed_closes(
        text_quotes, download_quotes, failed_tickers, data.limits.price_tolerance
    )


def union_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw bars and updates into one raw table, allowing for differing file schemas."""
    data = Dataset(spark, data_dir)
    return read_raw(spark, data.path("raw_bars"), data.path("bar_updates"))
