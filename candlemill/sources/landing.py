"""Landing zone for raw bars ahead of the bronze load.

Data is partitioned by normalized ticker, so padded and unpadded variants of a ticker are
overwritten together. The files themselves preserve the raw ticker values.
"""

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.errors import FolderConflictError, IncompleteFolderError
from candlemill.functions.text import normalize_ticker
from candlemill.schemas import RAW_BARS
from candlemill.sources import folders
from candlemill.sources.ticker_folders import (
    write_partitions_with_arrow,
    should_write_with_arrow,
)

PARTITION_COLUMN = "ticker_key"
# Truncated when a write starts and timestamped when it ends. Absent from other writers' folders.
_LANDED_MARKER = "_LANDED"
_STREAM_METADATA_DIR = "_spark_metadata"
# Landing tasks are dominated by file-open overhead, so use smaller partitions than usual.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def rebalance_by_ticker(bars: DataFrame) -> DataFrame:
    """Rebalance raw bars by normalized ticker, splitting skewed tickers across tasks."""
    keyed_df = bars.select(*RAW_BARS.names, normalize_ticker().alias(PARTITION_COLUMN))
    return keyed_df.hint("rebalance", PARTITION_COLUMN)


def overwrite_ticker_partitions(bars: DataFrame, path: str) -> None:
    """Overwrite the partitions for the tickers in ``bars``, leaving all others untouched."""
    spark = bars.sparkSession
    if folders.exists(spark, f"{path}/{_STREAM_METADATA_DIR}"):
        raise FolderConflictError(
            f"{path} belongs to a stream, whose log would hide these files"
        )
    with folders.session_defaults(spark, SMALL_PARTITIONS_CONF):
        if should_write_with_arrow(bars, path) and not folders.exists(spark, path):
            _write_initial_load(bars, folders.qualify_path(spark, path))
        else:
            folders.write_text(spark, f"{path}/{_LANDED_MARKER}", "")
            folders.write_partitions(rebalance_by_ticker(bars), path, PARTITION_COLUMN)
    folders.write_text(
        spark, f"{path}/{_LANDED_MARKER}", datetime.now().astimezone().isoformat()
    )


def _write_initial_load(bars: DataFrame, path: str) -> None:
    """Write to a staging folder, then rename it to publish all tickers atomically."""
    spark = bars.sparkSession
    staging_path = f"{path}-{uuid.uuid4().hex}"
    folders.write_text(spark, f"{staging_path}/{_LANDED_MARKER}", "")
    try:
        clustered_df = rebalance_by_ticker(bars).sortWithinPartitions(PARTITION_COLUMN)
        write_partitions_with_arrow(clustered_df, staging_path, PARTITION_COLUMN)
        os.rename(staging_path.removeprefix("file:"), path.removeprefix("file:"))
    finally:
        folders.delete_owned_folder(spark, staging_path)


def require_landing_complete(spark: SparkSession, path: str) -> None:
    """Raise if the last landing write was interrupted, since the data may mix two downloads."""
    if folders.get_file_size(spark, f"{path}/{_LANDED_MARKER}") == 0:
        raise IncompleteFolderError(
            f"the landing into {path} did not finish; run it again"
        )


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bars that the landing jobs wrote to ``path``."""
    require_landing_complete(spark, path)
    return folders.scan_parquet_files(spark, RAW_BARS, path)
