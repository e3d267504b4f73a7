"""Streaming jobs that maintain current prices, price alerts and sector turnover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, sequence, try_divide

from candlemill.operators.cleaning import deduplicate, normalize
from candlemill.operators.feed import with_mapped_sector
from candlemill.operators.keys import deduplicate_by_max, deduplicate_by_min
from candlemill.operators.quality import is_price_in_range, filter_usable_bars
from candlemill.operators.revisions import ARRIVAL_ORDER, addressed, delivery_date
from candlemill.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    LONG,
    UPDATE_METADATA,
    STRING,
    schema,
)
from candlemill.settings import QualityLimits
from candlemill.sources.tables import KeyedTable
from candlemill.streaming.merging import changes_from, merge_stream
from candlemill.streaming.running import StreamJob

_TRADES_SCHEMA = schema(ticker=STRING, date=DATE, close=DOUBLE, volume=LONG)
_ALERTS_SCHEMA = schema(schema(ticker=STRING, date=DATE), UPDATE_METADATA, ratio=DOUBLE)
_DAILY_TURNOVER_SCHEMA = schema(sector=STRING, date=DATE, n_bars=LONG, turnover=DOUBLE)


def current_bars_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each ticker's current bar and its update metadata."""
    return KeyedTable(
        spark, path, schema(_TRADES_SCHEMA, UPDATE_METADATA), key=("ticker",)
    )


def upsert_current_bars(
    updates: DataFrame, path: str, limits: QualityLimits
) -> StreamJob:
    """Upsert each ticker's latest valid bar; corrections to earlier dates do not overwrite it.

    State is bounded at one row per ticker, so it is kept in Spark's state store.
    """
    table = current_bars_table(updates.sparkSession, path).create_if_absent()
    is_valid = is_price_in_range(col("close"), limits) & (
        col("date") <= delivery_date()
    )
    bars = addressed(normalize(updates)).filter(is_valid).select(table.schema.names)
    writer = (
        deduplicate_by_max(bars, table.key, ["date", "volume", "update_id"])
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: table.upsert(batch))
    )
    return StreamJob(table.spark, writer, table.read)


def alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the first update per ticker and day with a large move from the open."""
    return KeyedTable(spark, path, _ALERTS_SCHEMA)


def alert_on_moves(
    updates: DataFrame, path: str, limits: QualityLimits, max_move: float = 0.03
) -> StreamJob:
    """Store one alert per ticker and day when a live price moves over ``max_move`` from the open."""
    open_price = col("open")
    close_price = col("close")
    is_same_day = col("date") == delivery_date()
    alerts = (
        addressed(normalize(updates))
        .filter(
            is_same_day
            & is_price_in_range(open_price, limits)
            & is_price_in_range(close_price, limits)
        )
        .withColumn("ratio", try_divide(close_price, open_price))
        .filter(~col("ratio").between(1 - max_move, 1 + max_move))
        .select(_ALERTS_SCHEMA.names)
    )
    table = alerts_table(updates.sparkSession, path)
    return merge_stream(
        alerts, table, lambda df: deduplicate_by_min(df, BAR_KEY, ARRIVAL_ORDER)
    )


def _daily_turnover_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{root}/daily", _DAILY_TURNOVER_SCHEMA, key=("sector", "date")
    )


def maintain_sector_turnover(
    updates: DataFrame, root: str, sector_map: DataFrame, limits: QualityLimits
) -> StreamJob:
    """Maintain deduplicated bars and daily turnover per sector under ``root``.

    Totals are recomputed for each day in a batch, so revised bars are not double-counted.
    """
    spark = updates.sparkSession
    bars_table = KeyedTable(spark, f"{root}/bars", _TRADES_SCHEMA).create_if_absent()
    daily_table = _daily_turnover_table(spark, root).create_if_absent()

    def process_batch(batch: DataFrame, _: int) -> None:
        with changes_from(batch, bars_table, deduplicate) as changes:
            bars_table.upsert(changes)
        affected_bars = with_mapped_sector(bars_table.read_days_of(batch), sector_map)
        turnover = F.sum(col("close") * col("volume")).alias("turnover")
        daily_table.upsert(
            affected_bars.groupBy(*daily_table.key).agg(
                count("*").alias("n_bars"), turnover
            )
        )

    trades = (
        filter_usable_bars(normalize(updates), limits)
        .filter(col("volume") >= 0)
        .select(_TRADES_SCHEMA.names)
    )
    writer = trades.writeStream.foreachBatch(process_batch)
    return StreamJob(spark, writer, lambda: read_turnover(spark, root))


def read_turnover(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Return sector totals for each non-empty sliding window of ``days`` calendar days."""
    window_starts = explode(sequence(date_sub("date", days - 1), "date"))
    return (
        _daily_turnover_table(spark, root)
        .read()
        .withColumn("window_start", window_starts)
        .groupBy("sector", "window_start")
        .agg(F.sum("n_bars").alias("n_bars"), F.sum("turnover").alias("turnover"))
    )
