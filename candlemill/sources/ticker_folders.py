"""Read and write ticker-partitioned tables with very high partition counts."""

import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.sources import folders

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark escapes in partition folder names.
_ESCAPES = {code: f"%{code:02X}" for code in (*range(32), 127, *b"\"#%'*/:=?\\{[]^")}
# Below this input size, a native write finishes faster than Python workers can start.
_MIN_ARROW_INPUT_BYTES = 4 << 20


def _url_decode_expr(expr: str) -> str:
    return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"


_ENCODED_TICKER_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/ticker=', -1), '/', 1)"
)
# SQL expression that extracts the ticker from a file path. The value is escaped twice: once in
# the partition folder name and again in the URI.
TICKER_FROM_PATH = (
    f"CASE WHEN contains({_ENCODED_TICKER_EXPR}, '%') THEN {_url_decode_expr(_url_decode_expr(_ENCODED_TICKER_EXPR))} "
    f"WHEN {_ENCODED_TICKER_EXPR} != '{_HIVE_DEFAULT_PARTITION}' THEN {_ENCODED_TICKER_EXPR} END"
)
IN_TICKER_FOLDER = (
    "startswith(substring_index(_metadata.file_path, '/', -2), 'ticker=')"
)


def read_ticker_folders(
    spark: SparkSession, schema: StructType, path: str
) -> DataFrame:
    """Read a fully written table. Filtering on a ticker opens only that ticker's files."""
    folders.require_complete(spark, path)
    if folders.count_children(spark, path) < folders.MANY_FILES_THRESHOLD:
        return folders.scan_parquet(spark, schema, path)
    return folders.scan_parquet_files(spark, schema, path).withColumn(
        "ticker", F.expr(TICKER_FROM_PATH)
    )


def should_write_with_arrow(df: DataFrame, path: str) -> bool:
    """Return whether the input is large enough for Arrow and ``path`` is locally mounted.

    On local file systems, Hadoop spawns a ``chmod`` process for every file and folder, which takes
    several times as long as writing a ticker's rows.
    """
    is_local_fs = folders.qualify_path(df.sparkSession, path).startswith("file:")
    return is_local_fs and folders.largest_input_bytes(df) >= _MIN_ARROW_INPUT_BYTES


def write_ticker_folders(df: DataFrame, path: str) -> None:
    """Overwrite a table with ``df``, which must already be partitioned and sorted by ticker."""
    if not should_write_with_arrow(df, path):
        folders.write_folder(df, path, "ticker")
        return
    folders.begin_overwrite(df, path, "ticker")
    write_partitions_with_arrow(df, path, "ticker")
    folders.write_text(df.sparkSession, f"{path}/{folders.SUCCESS_FLAG}", "")


def write_partitions_with_arrow(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` as partitioned Parquet to an empty, locally mounted folder.

    Rows must be sorted by ``partition_col`` within each task. Files are committed atomically and
    named after the task's partition ID, so task retries do not create duplicates.
    """
    root = folders.qualify_path(df.sparkSession, path).removeprefix("file:")

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch[partition_col])
            data = batch.drop_columns(partition_col)
            ends = encoded.run_ends.to_pylist()
            for value, start, end in zip(encoded.values.to_pylist(), [0, *ends], ends):
                yield value or _HIVE_DEFAULT_PARTITION, data.slice(start, end - start)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for value, group in groupby(
            split_by_partition(batches), key=lambda pair: pair[0]
        ):
            partition_path = f"{root}/{partition_col}={value.translate(_ESCAPES)}"
            temp_path = f"{partition_path}/.attempt-{task.taskAttemptId()}"
            os.makedirs(partition_path, exist_ok=True)
            table = pa.Table.from_batches([batch for _, batch in group])
            with pa.OSFile(temp_path, "wb") as file:
                pq.write_table(
                    table,
                    file,
                    use_dictionary=False,
                    store_schema=False,
                    write_page_checksum=True,
                )
            os.replace(
                temp_path,
                f"{partition_path}/part-{task.partitionId():05d}.snappy.parquet",
            )
        yield from ()

    df.mapInArrow(write_batches, "nothing int").collect()
