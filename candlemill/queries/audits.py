"""Data quality queries: load validation, profiling and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import calendars, irregularities, profiles, quality
from candlemill.operators.cleaning import clean
from candlemill.queries.dataset import Dataset


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten quality checks on the cleaned raw bars and report the overall status."""
    data = Dataset(spark, data_dir)
    return quality.quality_report(clean(data.table("raw_bars")), data.limits)


def quality_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per ticker before repair, to identify the series that fail a load."""
    data = Dataset(spark, data_dir)
    return quality.quality_by_ticker(data.normalized(), data.limits)


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrepaired rows that fail validation, once per violated rule."""
    data = Dataset(spark, data_dir)
    return quality.find_violations(data.normalized(), data.limits)


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, ticker count and date range before and after the bronze load."""
    return profiles.layer_profiles(Dataset(spark, data_dir).table("raw_bars"))


def ticker_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and total volume for each ticker in the raw bars."""
    return profiles.ticker_profile(Dataset(spark, data_dir).normalized())


def thin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with too few raw rows for reliable indicators."""
    data = Dataset(spark, data_dir)
    return profiles.thin_series(data.normalized(), data.limits.min_rows_per_ticker)


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped duplicates per ticker and how often duplicates have conflicting closes."""
    return profiles.dedup_audit(Dataset(spark, data_dir).normalized())


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose high or low is repaired, flagging changes beyond rounding tolerance."""
    data = Dataset(spark, data_dir)
    return profiles.repair_audit(data.normalized(), data.limits.price_tolerance)


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker count, row count and mean close per sector in bronze, largest first."""
    return profiles.sector_summary(Dataset(spark, data_dir).closes("sector"))


def sector_map_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers missing from the sector map or the bars, or with conflicting sectors."""
    data = Dataset(spark, data_dir)
    return profiles.sector_map_mismatches(
        data.usable_bars("sector"), data.table("sector_map")
    )


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of listed tickers with a bar on each trading day, to detect outages."""
    data = Dataset(spark, data_dir)
    return calendars.daily_coverage(data.usable_bars(), data.table("trading_days"))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each ticker's history."""
    data = Dataset(spark, data_dir)
    return calendars.calendar_gaps(data.usable_bars(), data.table("trading_days"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive bars with an unchanged close."""
    return irregularities.stale_price_runs(
        Dataset(spark, data_dir).usable_bars("volume")
    )


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-ticker return outliers that suggest a unit error or a split."""
    return irregularities.return_outliers(Dataset(spark, data_dir).usable_bars())


def unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated bars that are off by a factor of 100 and estimate the correct close."""
    return irregularities.find_unit_errors(
        Dataset(spark, data_dir).closes().filter("close > 0").dropna()
    )


def closed_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usable bars dated on non-trading days, which shift every rolling window."""
    data = Dataset(spark, data_dir)
    bars = quality.filter_usable_bars(data.closes("volume"), data.limits)
    return calendars.find_closed_day_bars(bars, data.table("trading_days"))
