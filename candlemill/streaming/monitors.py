"""Streaming jobs that monitor data quality and gaps in the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    lead,
)

from candlemill.functions.clock import truncate_to_hour, seconds_between
from candlemill.functions.series import ticker_window
from candlemill.operators.cleaning import normalize
from candlemill.operators.quality import null_rate_failures, build_violation_conditions
from candlemill.operators.revisions import delivery_date
from candlemill.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    UPDATE_METADATA,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from candlemill.settings import QualityLimits
from candlemill.sources.tables import KeyedTable
from candlemill.streaming.merging import merge_stream
from candlemill.streaming.running import StreamJob

_SEEN_UPDATES_SCHEMA = schema(
    UPDATE_METADATA, delivery_date=DATE, date=DATE, close=DOUBLE, volume=LONG
)
_HOURLY_QUALITY_SCHEMA = schema(
    hour_start=TIMESTAMP_NTZ,
    n_rows=LONG,
    n_null_close=LONG,
    n_null_volume=LONG,
    n_bad_price=LONG,
    n_negative_volume=LONG,
    n_late=LONG,
    n_future=LONG,
    passed=BOOLEAN,
)
_ACTIVE_DAYS_SCHEMA = schema(
    ticker=STRING, delivery_date=DATE, first_seen=TIMESTAMP_NTZ, last_seen=TIMESTAMP_NTZ
)


def _evaluate_hourly_quality(updates: DataFrame, limits: QualityLimits) -> DataFrame:
    violations = build_violation_conditions(limits)
    metric_conditions = {
        "null_close": violations["null_close"],
        "null_volume": violations["null_volume"],
        "n_bad_price": violations["price_range"],
        "n_negative_volume": violations["volume_positive"],
        "n_late": col("date") < col("delivery_date"),
        "n_future": col("date") > col("delivery_date"),
    }
    has_no_violations = greatest("n_bad_price", "n_negative_volume", "n_future") == 0
    return (
        updates.groupBy(truncate_to_hour(col("received_at")).alias("hour_start"))
        .agg(
            count("*").alias("n_rows"),
            *(count_if(c).alias(n) for n, c in metric_conditions.items()),
        )
        .withColumn("passed", has_no_violations & (null_rate_failures(limits) == ""))
        .withColumnsRenamed(
            {"null_close": "n_null_close", "null_volume": "n_null_volume"}
        )
    )


def hourly_quality_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of violation counts and pass/fail status for each hour with updates."""
    return KeyedTable(
        spark,
        f"{root}/hours",
        _HOURLY_QUALITY_SCHEMA,
        key=("hour_start",),
        day="hour_start",
    )


def monitor_quality(updates: DataFrame, root: str, limits: QualityLimits) -> StreamJob:
    """Upsert received updates and their violation counts per arrival hour under ``root``.

    Counts are recomputed for each day in a batch, so redelivered updates are not double-counted.
    """
    spark = updates.sparkSession
    key = ("delivery_date", "update_id")
    seen_table = KeyedTable(
        spark, f"{root}/seen", _SEEN_UPDATES_SCHEMA, key, day="delivery_date"
    ).create_if_absent()
    hourly_table = hourly_quality_table(spark, root).create_if_absent()

    def process_batch(batch: DataFrame, _: int) -> None:
        seen_table.upsert(batch.distinct())
        hourly_table.upsert(
            _evaluate_hourly_quality(seen_table.read_days_of(batch), limits)
        )

    normalized_updates = (
        normalize(updates)
        .select("*", delivery_date())
        .select(_SEEN_UPDATES_SCHEMA.names)
    )
    return StreamJob(
        spark,
        normalized_updates.writeStream.foreachBatch(process_batch),
        hourly_table.read,
    )


def _active_days_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        _ACTIVE_DAYS_SCHEMA,
        ("ticker", "delivery_date"),
        day="delivery_date",
    )


def monitor_update_gaps(updates: DataFrame, path: str) -> StreamJob:
    """Track the first and last arrival time per ticker and day.

    This is enough to detect every gap of a day or more exactly, even with out-of-order updates.
    Updates with a null ticker are retained because they still advance the feed's latest timestamp.
    """
    spark = updates.sparkSession
    table = _active_days_table(spark, path)

    def aggregate_time_bounds(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.key).agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    arrival_times = normalize(updates).select(
        "ticker", delivery_date(), "received_at", "received_at"
    )
    merge_job = merge_stream(
        arrival_times.toDF(*_ACTIVE_DAYS_SCHEMA.names), table, aggregate_time_bounds
    )
    return StreamJob(spark, merge_job.writer, lambda: read_update_gaps(spark, path))


def read_update_gaps(
    spark: SparkSession, path: str, longer_than_hours: int = 168
) -> DataFrame:
    """Return each ticker's update gaps that exceed ``longer_than_hours``.

    Ongoing gaps are measured up to the latest update in the entire feed.
    """
    if longer_than_hours < 24:
        raise ValueError("silences shorter than a day are not recorded")
    active_days = _active_days_table(spark, path).read()
    latest_update_at = active_days.agg(F.max("last_seen")).scalar()
    resumed_at = lead("first_seen").over(ticker_window().orderBy("delivery_date"))
    gap_seconds = seconds_between(
        col("silent_from"), coalesce("resumed_at", latest_update_at)
    )
    return (
        active_days.filter(isnotnull("ticker"))
        .select(
            "ticker",
            col("last_seen").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .withColumn("silent_seconds", gap_seconds)
        .filter(col("silent_seconds") > 3600 * longer_than_hours)
        .withColumn("silent_seconds", floor("silent_seconds").cast("long"))
    )
