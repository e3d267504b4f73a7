"""Change history queries: restatements, bar versions, corporate actions, renames and sectors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import corporate, revisions
from candlemill.operators.cleaning import select_deduplicated_bars
from candlemill.operators.feed import to_raw
from candlemill.queries.dataset import Dataset
from candlemill.sources.catalog import publish_table


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the download with bronze and report days added, removed and restated per ticker."""
    data = Dataset(spark, data_dir)
    return revisions.restatements(
        data.closes(), select_deduplicated_bars(to_raw(data.download()), ["close"])
    )


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table of each updated bar's versions and their validity intervals."""
    data = Dataset(spark, data_dir)
    versions = revisions.version_history(data.table("bar_updates"))
    return publish_table(versions, "bar_versions", data.work_path("bar_versions"))


def bars_as_known(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    loaded_on: date | None = None,
) -> DataFrame:
    """Return a point-in-time snapshot of bronze as of the start of ``day``.

    ``day`` defaults to the first of the run date's month, or ``loaded_on`` if that is later.
    """
    data = Dataset(spark, data_dir)
    bronze = select_deduplicated_bars(data.table("raw_bars"))
    updates = data.table("bar_updates")
    if day is None:
        day = loaded_on = max(
            data.limits.run_date.replace(day=1), loaded_on or date.min
        )
    return revisions.as_known_before(bronze, updates, day, loaded_on)


def action_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-relative returns for the ten bars before and after dividends and splits."""
    data = Dataset(spark, data_dir)
    return corporate.event_study(data.usable_bars(), data.table("corporate_actions"))


def split_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each announced split is reflected in prices before any adjustment."""
    data = Dataset(spark, data_dir)
    return corporate.check_splits_against_prices(
        data.usable_bars(), data.table("corporate_actions")
    )


def history_readjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes for subsequent splits and dividends."""
    data = Dataset(spark, data_dir)
    return corporate.adjust_for_corporate_actions(
        data.usable_bars(), data.table("corporate_actions")
    )


def sector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table of each ticker's sector membership periods."""
    data = Dataset(spark, data_dir)
    periods = corporate.sector_history(data.usable_bars("sector"))
    return publish_table(periods, "sector_periods", data.work_path("sector_periods"))


def rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former ticker to its current ticker through any number of renames."""
    return corporate.resolve_rename_chains(
        Dataset(spark, data_dir).table("ticker_renames")
    )


def renamed_history_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's closes and returns as a single series across ticker renames."""
    data = Dataset(spark, data_dir)
    return corporate.merge_renamed_tickers(
        data.usable_bars(), data.table("ticker_renames")
    )
