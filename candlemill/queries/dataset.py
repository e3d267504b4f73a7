"""Access to a directory of input tables and the layers derived from them."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.functions.series import repartition_by_ticker
from candlemill.operators.cleaning import (
    select_deduplicated_bars,
    clean,
    deduplicate_series,
    normalize,
    with_lineage,
)
from candlemill.operators.feed import Download
from candlemill.operators.indicators import to_silver
from candlemill.operators.quality import filter_usable_bars
from candlemill.settings import QualityLimits
from candlemill.sources.footers import find_file_layouts
from candlemill.sources.inputs import find_table, read_table, required_columns
from candlemill.sources.scratch import new_scratch_path
from candlemill.streaming.running import FILES_PER_BATCH, read_stream

RUN_DATE_SETTING = "spark.candlemill.runDate"
DEFAULT_RUN_DATE = "2024-12-31"
# Default ticker for built-in lookups and previews.
EXAMPLE_TICKER = "ZEVQOR"

TABLES = {
    "raw_bars": schemas.RAW_BARS,
    "bar_updates": schemas.BAR_UPDATES,
    "feed_bars": schemas.FEED_BARS,
    "feed_lines": schemas.FEED_LINES,
    "fetch_errors": schemas.FETCH_ERRORS,
    "symbol_universe": schemas.SYMBOL_UNIVERSE,
    "sector_map": schemas.SECTOR_MAP,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
    "ticker_renames": schemas.TICKER_RENAMES,
    "trading_days": schemas.TRADING_DAYS,
}


@dataclass(frozen=True)
class Dataset:
    """Input tables in ``folder``, each stored as a file or directory named ``<name>.<format>``."""

    spark: SparkSession
    folder: str

    @cached_property
    def limits(self) -> QualityLimits:
        """Default quality limits, using the run date from the session config."""
        run_date = self.spark.conf.get(RUN_DATE_SETTING, DEFAULT_RUN_DATE)
        return QualityLimits(date.fromisoformat(run_date))

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return find_table(self.spark, self.folder, table)

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, TABLES[name], self.path(name))

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read an input table as a file stream. Existing files must have the required columns."""
        find_file_layouts(self.spark, self.path(name), required_columns(TABLES[name]))
        return read_stream(self.spark, TABLES[name], self.path(name), files_per_batch)

    @cached_property
    def _workspace(self) -> str:
        return new_scratch_path(self.spark)

    def work_path(self, name: str) -> str:
        """Return a run-specific output path in the shared scratch directory."""
        return f"{self._workspace}/{name}"

    def work_name(self, name: str) -> str:
        """Return a catalog identifier unique to this run."""
        return f"{name}_{self._workspace[-12:]}"

    def download(self, bars: DataFrame | None = None) -> Download:
        """Build the run date's download, using ``bars`` instead of the stored feed if given."""
        return Download(
            bars=self.table("feed_bars") if bars is None else bars,
            universe=self.table("symbol_universe"),
            errors=self.table("fetch_errors"),
            sector_map=self.table("sector_map"),
            run_date=self.limits.run_date,
        )

    def normalized(self) -> DataFrame:
        """Return all raw rows with types cast and strings trimmed, but no repairs applied."""
        return normalize(self.table("raw_bars")).select(schemas.BARS.names)

    def bronze(self) -> DataFrame:
        """Return the rows that a full bronze load writes."""
        return with_lineage(select_deduplicated_bars(self.table("raw_bars")))

    def bronze_series(self) -> DataFrame:
        """Return bronze rows partitioned by ticker, ready for computing indicators or writing."""
        bars = clean(self.table("raw_bars")).select(schemas.BARS.names)
        return with_lineage(deduplicate_series(bars))

    def closes(self, *extra_columns: str) -> DataFrame:
        """Return the key, close and ``extra_columns`` for every bronze bar."""
        return select_deduplicated_bars(
            self.table("raw_bars"), ["close", *extra_columns]
        )

    def usable_bars(self, *extra_columns: str) -> DataFrame:
        """Return the key, close and ``extra_columns`` for bronze bars usable for analysis."""
        return repartition_by_ticker(
            filter_usable_bars(self.closes(*extra_columns), self.limits)
        )

    def usable_silver(self, *extra_columns: str) -> DataFrame:
        """Return usable bars with silver indicators, computed before unusable bars are dropped."""
        bars_with_ticker = self.closes(*extra_columns).dropna(subset="ticker")
        return filter_usable_bars(to_silver(bars_with_ticker), self.limits)
