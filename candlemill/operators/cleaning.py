"""Clean and deduplicate raw rows into one bar per ticker and day."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    isnotnull,
    least,
    lit,
    trim,
    when,
    xxhash64,
)

from candlemill.functions.series import repartition_by_ticker
from candlemill.functions.text import sql_in_predicate, normalize_ticker
from candlemill.operators.keys import deduplicate_by_max
from candlemill.schemas import BAR_KEY, BARS
from candlemill.settings import BRONZE_SOURCE

# Volume accumulates during the day, so the highest volume identifies the final version of a bar.
# The other columns are only tie-breakers.
VERSION_PRECEDENCE = ("volume", "close", "open", "high", "low", "sector")
# A ticker with more raw rows than this would cause a straggler task when partitioning by ticker.
_SKEW_THRESHOLD_ROWS = 100_000


def normalize(raw_df: DataFrame) -> DataFrame:
    """Cast bar columns to their bronze types and trim strings. Other columns pass through."""
    fields_to_cast = [field for field in BARS if field not in raw_df.schema]
    typed_df = raw_df.withColumns(
        {f.name: col(f.name).cast(f.dataType) for f in fields_to_cast}
    )
    return typed_df.withColumns(
        {"ticker": normalize_ticker(), "sector": trim("sector")}
    )


def repair_high_low() -> dict[str, Column]:
    """Return high and low expressions widened to include the close. Nulls stay null."""
    return {
        "high": when(isnotnull("high"), greatest("high", "close")),
        "low": when(isnotnull("low"), least("low", "close")),
    }


def clean(raw_df: DataFrame) -> DataFrame:
    """Normalize and repair every row without dropping any."""
    return normalize(raw_df).withColumns(repair_high_low())


def deduplicate(bars: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the highest version of each cleaned bar by precedence, then by ``tie_breakers``."""
    precedence = [name for name in VERSION_PRECEDENCE if name in bars.columns]
    return deduplicate_by_max(bars, BAR_KEY, [*precedence, *tie_breakers])


def deduplicate_series(bars: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate` and partition by ticker, sharing one shuffle.

    Skewed tickers are detected with a row count and deduplicated per day before that shuffle.
    """
    counts = bars.groupBy(xxhash64("ticker")).count()
    if skewed_keys := counts.filter(col("count") > _SKEW_THRESHOLD_ROWS).collect():
        is_skewed = sql_in_predicate(
            "xxhash64(ticker)", (key_hash for key_hash, _ in skewed_keys)
        )
        bars = bars.filter(f"NOT {is_skewed}").union(
            deduplicate(bars.filter(is_skewed))
        )
    return deduplicate(repartition_by_ticker(bars))


def select_deduplicated_bars(
    raw_df: DataFrame, columns: Sequence[str] = VERSION_PRECEDENCE
) -> DataFrame:
    """Return the key and the requested columns of the cleaned, deduplicated bars.

    A lower-precedence column cannot affect the value selected for a higher-precedence one, so
    columns after the last requested one are pruned from both the scan and the shuffle.
    """
    prefix_length = max(
        (VERSION_PRECEDENCE.index(name) + 1 for name in columns), default=0
    )
    deduped_df = deduplicate(
        clean(raw_df).select(*BAR_KEY, *VERSION_PRECEDENCE[:prefix_length])
    )
    return deduped_df.select(
        [name for name in BARS.names if name in (*BAR_KEY, *columns)]
    )


def with_lineage(
    bars: DataFrame, ingested_at: datetime | None = None, source: str = BRONZE_SOURCE
) -> DataFrame:
    """Add the source name and a single ingestion timestamp, which defaults to the current time."""
    load_time = current_timestamp() if ingested_at is None else lit(ingested_at)
    return bars.withColumns({"_ingested_at": load_time, "_source": lit(source)})
