"""Parquet tables with a unique key, supporting full overwrites and row-level updates.

A table is always a plain partitioned Parquet folder, so any reader sees every merged row. An
update rewrites only the affected partitions, staging their new contents under ``_pending`` first.
If the rewrite is interrupted, this library reads those partitions from staging, and the next
update completes the commit. Concurrent writers are not supported.
"""

import dataclasses
import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lit,
    nullif,
    pmod,
    regexp_substr,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.errors import FolderConflictError
from candlemill.functions.series import repartition_by_ticker
from candlemill.functions.text import sql_in_predicate
from candlemill.operators.keys import matching, not_matching
from candlemill.session import get_shuffle_partitions
from candlemill.sources import folders, positions
from candlemill.sources.scratch import cached
from candlemill.sources.ticker_folders import read_ticker_folders, write_ticker_folders

_MONTH_COLUMN = "month_start"
_BUCKET_PREFIX = "ticker_bucket_of_"
# These buckets use Spark's shuffle hash, so a task partitioned by ticker writes to only one.
_GROUP_PREFIX = "ticker_group_of_"
_TYPICAL_MONTH_COUNT = 60
# Below these thresholds, add a shuffle to avoid writing many small files.
_MIN_INPUT_BYTES_PER_TASK = 1 << 20
_MIN_ROWS_PER_FILE = 500
# Maximum number of partitions to list in an IN predicate.
_MAX_LISTED_VALUES = 10_000
# A rewrite task sorts its entire input, and Spark's default 128 MB decompresses to nearly 1 GB.
_REWRITE = {
    **folders.PARQUET_COMPRESSION_CONF,
    "spark.sql.files.maxPartitionBytes": "64m",
}

# Maps each partition column name to the expression that derives it from the key.
PartitionLayout = dict[str, Column]


@dataclasses.dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that is unique on ``key``, using null-safe key comparison.

    With ``by_ticker``, a full load writes one file per ticker, which suits lookups. Otherwise the
    table is partitioned into ``ticker_buckets`` buckets and then by month of ``day``, which suits
    scans and merges. The default bucket count makes each partition about the size of one of the
    session's shuffle partitions. Reads and updates use the existing layout on disk.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = schemas.BAR_KEY
    day: str = "date"
    by_ticker: bool = False
    ticker_buckets: int | None = None

    def create_if_absent(self) -> "KeyedTable":
        """Create an empty table if its folder is missing or empty."""
        if not any(folders.iter_child_names(self.spark, self.path)):
            folders.write_text(self.spark, f"{self.path}/{folders.SUCCESS_FLAG}", "")
        return self

    def is_blank(self) -> bool:
        """Return whether no rows have been written since :meth:`create_if_absent`."""
        return self._first_entry() is None and not self._is_unfinished()

    def read(self) -> DataFrame:
        """Read the current rows. Call again after an update, which replaces the data files."""
        return self._read(self._layout()).select(self.schema.names)

    def read_namesakes_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key appears in ``keys_df``, scanning only the relevant partitions."""
        layout = self._layout()
        table_df = self._read_partitions_of(keys_df, layout).select(self.schema.names)
        if "ticker" in layout or self._is_unfinished():
            return matching(table_df, keys_df, self.key)
        return positions.filter_scan_by_key(table_df, keys_df, self.key, found=True)

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the rows for the dates in ``df``. The ``day`` column must be part of the key."""
        layout, date_col = self._layout(), col(self.day)
        # Safe to collect: the result is bounded by the number of dates, not the row count.
        dates = (
            df.select(
                date_col.cast("string"), _truncate_to_month(date_col).cast("string")
            )
            .distinct()
            .collect()
        )
        table_df = self._read(layout).filter(
            sql_in_predicate(self.day, (row[0] for row in dates))
        )
        if _MONTH_COLUMN in layout:
            table_df = table_df.filter(
                sql_in_predicate(_MONTH_COLUMN, {row[1] for row in dates})
            )
        return table_df.select(self.schema.names)

    def read_since(self, start_dates_df: DataFrame) -> DataFrame:
        """Read the partitions covering each ``ticker`` in ``start_dates_df`` from ``since`` onward.

        A null ``since`` selects the ticker's full history. The result may include extra rows.
        """
        if not (layout := self._layout()):
            return self.read()
        partition_col, partition_expr = next(iter(layout.items()))
        # min() skips null dates, so wrap them in a struct, where nulls sort first.
        min_month = F.min(struct(_truncate_to_month(col("since")).alias("month")))[
            "month"
        ].cast("string")
        start_months = (
            start_dates_df.groupBy(xxhash64(partition_expr))
            .agg(min_month)
            .take(_MAX_LISTED_VALUES + 1)
        )
        if len(start_months) > _MAX_LISTED_VALUES:
            return self._read(layout).select(self.schema.names)
        if "ticker" in layout:
            # One file holds all of a ticker's months, and file pruning needs a plain IN list.
            start_months = [
                (partition_hash, None) for partition_hash, _ in start_months
            ]
        hashes_by_month = defaultdict(list)
        for partition_hash, month in start_months:
            hashes_by_month[month].append(partition_hash)
        date_col = _MONTH_COLUMN if _MONTH_COLUMN in layout else self.day
        conditions = []
        for month, hashes in hashes_by_month.items():
            date_filter = f"{date_col} >= DATE '{month}'" if month else "true"
            conditions.append(
                sql_in_predicate(f"xxhash64({partition_col})", hashes)
                + f" AND {date_filter}"
            )
        table_df = self._read(layout).filter(" OR ".join(conditions) or "false")
        return table_df.select(self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``. Reads fail until the write completes."""
        layout = self._layout_for(self.by_ticker, self.ticker_buckets)
        if "ticker" in layout:
            write_ticker_folders(self._clustered(df, layout), self.path)
            return
        df = df.select(self.schema.names)
        bytes_per_task = folders.largest_input_bytes(df) // get_shuffle_partitions(
            self.spark
        )
        is_grouped = any(name.startswith(_GROUP_PREFIX) for name in layout)
        if is_grouped and bytes_per_task >= _MIN_INPUT_BYTES_PER_TASK:
            # Spark skips this shuffle if the data is already partitioned by ticker, e.g. after
            # computing indicators.
            output_df = self._sorted(
                repartition_by_ticker(df).withColumns(layout), layout
            )
        else:
            output_df = self._clustered(df, layout)
        with folders.session_defaults(self.spark, folders.PARQUET_COMPRESSION_CONF):
            folders.write_folder(output_df, self.path, *layout)

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing rows with matching keys. ``df`` must be unique on the key."""
        layout = self._prepare_change()
        with cached(df.select(self.schema.names)) as df:
            table_df = self._read_partitions_of(df, layout)
            if "ticker" in layout:
                unchanged_df, updates_df = not_matching(table_df, df, self.key), df
            else:
                unchanged_df = positions.filter_scan_by_key(
                    table_df, df, self.key, found=False
                )
                updates_df = df if _is_small(table_df) else self._gathered(df, layout)
            self._stage(
                unchanged_df.select(df.columns).union(updates_df.select(df.columns))
            )
        self._finish(layout)
        folders.delete_owned_folder(self.spark, self._pending)

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the rows matching ``condition``, a key predicate, with its matches in ``df``."""
        layout = self._prepare_change()
        table_df = self._read(layout)
        with cached(df.select(self.schema.names).filter(condition)) as df:
            stale_df = table_df.filter(condition)
            partition_filter = _build_partition_filter(
                stale_df.select(df.columns).union(df), layout
            )
            unchanged_df = table_df.filter(partition_filter).filter(
                ~condition.eqNullSafe(True)
            )
            staged_df = self._stage(unchanged_df.select(df.columns).union(df))
        # Dynamic overwrite skips partitions with no rows to write, so truncate them explicitly.
        emptied_df = stale_df.filter(
            f"NOT {_build_partition_filter(staged_df, layout)}"
        )
        partition_pattern = "".join(f"/{name}=[^/]*" for name in layout)
        partition_path = regexp_substr(
            "_metadata.file_path", lit(f"{partition_pattern}(?=/[^/]*$)")
        )
        for (subpath,) in emptied_df.select(partition_path).distinct().collect():
            folders.write_folder(
                staged_df.drop(*layout).limit(0), self.path + unquote(subpath)
            )
        self._finish(layout)
        folders.delete_owned_folder(self.spark, self._pending)

    def export(self, path: str) -> "KeyedTable":
        """Copy the table to ``path`` using this instance's configured partition layout."""
        folders.require_disjoint_paths(self.spark, self.path, path)
        target = dataclasses.replace(self, path=path)
        target.replace(self.read())
        return target

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending"

    def _is_unfinished(self) -> bool:
        return folders.is_complete(self.spark, self._pending)

    def _read(self, layout: PartitionLayout) -> DataFrame:
        """Read the table with its partition columns, taking uncommitted partitions from staging."""
        derived_cols = [name for name in layout if name not in self.schema.names]
        derived_types = {
            name: schemas.DATE if name == _MONTH_COLUMN else schemas.LONG
            for name in derived_cols
        }
        read_fn = read_ticker_folders if "ticker" in layout else folders.read_folder
        table_df = read_fn(
            self.spark, schemas.schema(self.schema, **derived_types), self.path
        )
        if not self._is_unfinished():
            return table_df
        staged_df = folders.scan_parquet(self.spark, self.schema, self._pending)
        unchanged_df = table_df.filter(
            f"NOT {_build_partition_filter(staged_df, layout)}"
        )
        return unchanged_df.unionByName(staged_df.withColumns(layout))

    def _read_partitions_of(self, df: DataFrame, layout: PartitionLayout) -> DataFrame:
        """Read the partitions that ``df`` maps to, via an IN filter or, if many, a semi join."""
        table_df = self._read(layout)
        if not layout:
            return table_df
        hash_expr = f"xxhash64({', '.join(layout)})"
        hashes_df = df.select(xxhash64(*layout.values()).alias("wanted")).distinct()
        if len(hashes := hashes_df.take(_MAX_LISTED_VALUES + 1)) > _MAX_LISTED_VALUES:
            return table_df.join(hashes_df, expr(f"{hash_expr} = wanted"), "left_semi")
        return table_df.filter(
            sql_in_predicate(
                hash_expr, (partition_hash for (partition_hash,) in hashes)
            )
        )

    def _prepare_change(self) -> PartitionLayout:
        folders.require_complete(self.spark, self.path)
        if not (layout := self._layout()):
            raise FolderConflictError(
                f"{self.path} has another writer's layout; export it first"
            )
        if self._is_unfinished():
            self._finish(layout)
        return layout

    def _stage(self, df: DataFrame) -> DataFrame:
        with folders.session_defaults(self.spark, folders.PARQUET_COMPRESSION_CONF):
            return folders.overwrite_and_read(df, self._pending)

    def _finish(self, layout: PartitionLayout) -> None:
        # Use the staged schema, since the job that wrote it may have had additional columns.
        staged_df = self.spark.read.parquet(self._pending)
        table = dataclasses.replace(self, schema=staged_df.schema)
        cluster_fn = (
            table._clustered
            if "ticker" in layout or _is_small(staged_df)
            else table._gathered
        )
        with folders.session_defaults(self.spark, _REWRITE):
            folders.write_partitions(cluster_fn(staged_df, layout), self.path, *layout)
        folders.mark_incomplete(self.spark, self._pending)

    def _clustered(self, df: DataFrame, layout: PartitionLayout) -> DataFrame:
        df = df.select(self.schema.names)
        if "ticker" in layout:
            return repartition_by_ticker(df).sortWithinPartitions("ticker", self.day)
        # The rebalance hint splits skewed partitions across tasks.
        return self._sorted(df.withColumns(layout).hint("rebalance", *layout), layout)

    def _gathered(self, df: DataFrame, layout: PartitionLayout) -> DataFrame:
        """Sort a file-backed or cached ``df`` for writing, shuffling only to avoid small files."""
        file_ids_df = df.select(
            xxhash64(spark_partition_id(), *layout.values()).alias("file")
        )
        avg_rows_per_file = (
            file_ids_df.groupBy("file").count().agg(avg("count")).first()[0] or 0
        )
        if avg_rows_per_file < _MIN_ROWS_PER_FILE:
            return self._clustered(df, layout)
        return self._sorted(df.withColumns(layout), layout)

    def _sorted(self, df: DataFrame, layout: PartitionLayout) -> DataFrame:
        return df.sortWithinPartitions(*layout, *self.key)

    def _first_entry(self) -> str | None:
        names = folders.iter_child_names(self.spark, self.path)
        return next((name for name in names if not name.startswith(("_", "."))), None)

    def _layout(self) -> PartitionLayout:
        """Infer the partition layout from folder names, returning ``{}`` if it is unrecognized.

        An empty table uses the configured layout.
        """
        if (entry := self._first_entry()) is None:
            return self._layout_for(self.by_ticker, self.ticker_buckets)
        bucket_match = re.match(rf"({_BUCKET_PREFIX}|{_GROUP_PREFIX})(\d+)=", entry)
        prefix, n_buckets = (
            bucket_match.groups() if bucket_match else (_BUCKET_PREFIX, 1)
        )
        layout = self._layout_for(entry.startswith("ticker="), int(n_buckets), prefix)
        return layout if entry.startswith(f"{next(iter(layout))}=") else {}

    def _layout_for(
        self, by_ticker: bool, n_buckets: int | None, prefix: str = _BUCKET_PREFIX
    ) -> PartitionLayout:
        if by_ticker:
            # Partition paths cannot distinguish an empty ticker from null.
            return {"ticker": nullif("ticker", lit(""))}
        layout = {}
        if "ticker" in self.key:
            if not n_buckets:
                prefix = _GROUP_PREFIX
                n_buckets = _group_count(get_shuffle_partitions(self.spark))
            ticker_hash = (
                F.hash("ticker").cast("long")
                if prefix == _GROUP_PREFIX
                else xxhash64("ticker")
            )
            layout[f"{prefix}{n_buckets}"] = pmod(ticker_hash, lit(n_buckets))
        if self.day in self.key:
            layout[_MONTH_COLUMN] = _truncate_to_month(col(self.day))
        return layout


def _group_count(n_tasks: int) -> int:
    """Return a bucket count that divides ``n_tasks`` and yields about one partition per task."""
    return max(
        (n for n in range(1, n_tasks // _TYPICAL_MONTH_COUNT + 1) if n_tasks % n == 0),
        default=1,
    )


def _is_small(df: DataFrame) -> bool:
    return folders.largest_input_bytes(df) < positions.SMALL_TABLE_BYTES


def _truncate_to_month(date_col: Column) -> Column:
    return trunc(date_col.cast("date"), "month")


def _build_partition_filter(df: DataFrame, layout: PartitionLayout) -> str:
    """Build a SQL predicate that selects the partitions present in ``df``.

    This collects one hash per partition, which is less data than Spark's own file listing.
    """
    hashes = df.select(xxhash64(*layout.values())).distinct().collect()
    return sql_in_predicate(
        f"xxhash64({', '.join(layout)})",
        (partition_hash for (partition_hash,) in hashes),
    )


def bronze_table(
    spark: SparkSession,
    path: str,
    by_ticker: bool = True,
    ticker_buckets: int | None = None,
) -> KeyedTable:
    """Return the bronze table, which holds validated bars with lineage columns."""
    return KeyedTable(
        spark, path, schemas.BRONZE, by_ticker=by_ticker, ticker_buckets=ticker_buckets
    )


def silver_table(
    spark: SparkSession,
    path: str,
    by_ticker: bool = True,
    ticker_buckets: int | None = None,
) -> KeyedTable:
    """Return the silver table, which holds bronze rows enriched with indicators."""
    return KeyedTable(
        spark, path, schemas.SILVER, by_ticker=by_ticker, ticker_buckets=ticker_buckets
    )
