"""Transform the provider feed into raw bars."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from candlemill.functions.clock import midnight_literal
from candlemill.functions.text import sector_or_unknown, symbol_to_ticker
from candlemill.operators.keys import union_all
from candlemill.schemas import FEED_NUMBERS, RAW_BARS
from candlemill.settings import EXCHANGE_SUFFIX, HISTORY_START
from candlemill.sources.scratch import materialize


@dataclass(frozen=True)
class Download:
    """The requested symbols, received bars and errors of a single download.

    Covers ``start`` (inclusive) to ``run_date`` (exclusive, as that trading day is incomplete).
    ``bars`` may be a streaming DataFrame.
    """

    bars: DataFrame
    universe: DataFrame
    errors: DataFrame
    sector_map: DataFrame
    run_date: date
    start: date = HISTORY_START
    suffix: str = EXCHANGE_SUFFIX

    def bars_in_range(self) -> DataFrame:
        """Filter bars to the date range. The predicate is pushed down to the Parquet scan."""
        timestamp = col("date")
        in_range = (timestamp >= midnight_literal(self.start)) & (
            timestamp < midnight_literal(self.run_date)
        )
        return self.bars.filter(in_range)


def flatten(feed: DataFrame) -> DataFrame:
    """Flatten the ``bar`` struct's numeric fields, keeping top-level values where it is null."""
    if "bar" not in feed.columns:
        return feed
    bar_struct = col("bar")
    numeric_cols = {
        name: when(bar_struct.isNotNull(), bar_struct[name]).otherwise(col(name))
        for name in FEED_NUMBERS.names
    }
    return feed.withColumns(numeric_cols).drop("bar")


def adjust_prices(feed: DataFrame) -> DataFrame:
    """Scale flattened prices so close equals ``adj_close``. Rows without one are unchanged."""
    factor = when(isnull("adj_close"), 1.0).otherwise(try_divide("adj_close", "close"))
    scaled = {name: col(name) * factor for name in ("open", "high", "low")}
    return feed.withColumns({**scaled, "close": coalesce("adj_close", "close")}).drop(
        "adj_close"
    )


def with_mapped_sector(df: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Look up each row's sector by ticker, overwriting any existing value.

    The map grows with the number of tickers, so broadcasting is left to Spark's size threshold.
    """
    joined_df = df.drop("sector").join(
        sector_map.select("ticker", "sector"), "ticker", "left"
    )
    return joined_df.withColumn("sector", sector_or_unknown())


def _union_source_symbols(**sources: DataFrame) -> DataFrame:
    """Union the symbols of all sources, setting ``kind`` to the source name."""
    return union_all(
        df.select("symbol", lit(kind).alias("kind")) for kind, df in sources.items()
    )


def accepted_symbols(download: Download) -> DataFrame:
    """Return the distinct requested symbols that had no errors, with their ticker and sector."""
    symbols = (
        _union_source_symbols(request=download.universe, error=download.errors)
        .groupBy("symbol")
        .agg(bool_or(col("kind") == "error").alias("failed"))
        .filter("NOT failed")
    )
    tickers = symbols.withColumn("ticker", symbol_to_ticker("symbol", download.suffix))
    return with_mapped_sector(tickers, download.sector_map).select(
        "symbol", "ticker", "sector"
    )


def to_raw(download: Download) -> DataFrame:
    """Return adjusted bars for the accepted symbols, enriched with ticker and sector.

    The universe, errors and sector map are combined and materialized first, so the bars need only
    one join, against a table of known size. If that table is too large to broadcast, adaptive
    query execution (AQE) splits skewed partitions.
    """
    bars = adjust_prices(flatten(download.bars_in_range()))
    return bars.join(materialize(accepted_symbols(download)), "symbol").select(
        RAW_BARS.names
    )


def symbol_outcomes(download: Download) -> DataFrame:
    """Return each requested symbol's row count and status (``ok``, ``empty`` or ``error``)."""
    kind = col("kind")
    n_rows = count_if(kind == "bar")
    status = (
        when(bool_or(kind == "error"), "error")
        .when(n_rows == 0, "empty")
        .otherwise("ok")
    )
    return (
        _union_source_symbols(
            bar=download.bars_in_range(),
            error=download.errors,
            request=download.universe,
        )
        .groupBy("symbol")
        .agg(
            n_rows.alias("n_rows"),
            status.alias("status"),
            bool_or(kind == "request").alias("requested"),
        )
        .filter("requested")
        .drop("requested")
    )


def failure_reasons(outcomes: DataFrame, errors: DataFrame) -> DataFrame:
    """Summarize each failed symbol's distinct errors, including the latest error message."""
    error_summary = (
        errors.select("symbol", "failed_at", "message")
        .distinct()
        .groupBy("symbol")
        .agg(
            count("*").alias("n_errors"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
            F.max(struct("failed_at", "message"))["message"].alias("last_message"),
        )
    )
    failed_symbols = outcomes.filter(col("status") != "ok").select("symbol", "status")
    return failed_symbols.join(error_summary, "symbol", "left").fillna(0, "n_errors")


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """Return a single row with the counts of successful and failed symbols."""
    succeeded = col("status") == "ok"
    return outcomes.agg(
        count_if(succeeded).alias("n_succeeded"), count_if(~succeeded).alias("n_failed")
    )


def summarize_ingestion(download: Download) -> DataFrame:
    """Return the outcome of every requested symbol, with the run totals on each row."""
    outcomes = symbol_outcomes(download)
    totals = outcome_totals(outcomes).select(struct("*")).scalar()
    return outcomes.withColumn("totals", totals).select(*outcomes.columns, "totals.*")
