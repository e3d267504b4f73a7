"""Parquet folder I/O utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from candlemill.errors import FolderConflictError, IncompleteFolderError

SUCCESS_FLAG = "_SUCCESS"
# Clearing a folder is not atomic, so this is written to its success flag before an overwrite.
_INCOMPLETE_MARKER = "being replaced"
# On local disk, Hadoop adds a checksum file per data file, which is a third of the write cost for
# small files. Parquet pages have their own checksums. Other file systems ignore these options.
NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Prices and indicators have high cardinality and compress best in order, with zstd and no
# dictionary encoding.
PARQUET_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.enable.dictionary": "false",
}
# Spark's partition discovery is quadratic in the number of folders, and its scans launch a task
# for every few files. At or above this threshold, discovery is skipped and scans are coalesced.
MANY_FILES_THRESHOLD = 500
_FILES_PER_TASK = 500
_BYTES_PER_TASK = 64 << 20
# Spark's default size estimate for a relation without statistics.
_UNKNOWN_BYTES = (1 << 63) - 1
_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` if ``path`` is missing or a folder."""
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def read_bytes(spark: SparkSession, path: str, offset: int, length: int) -> bytes:
    """Read a small byte range from a file."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        file.seek(offset)
        return bytes(file.readNBytes(length))


def iter_child_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the names of a folder's direct children, or nothing if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def count_children(spark: SparkSession, path: str) -> int:
    """Count the direct children of a folder."""
    fs, hadoop_path = locate(spark, path)
    return len(fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder's success flag indicates a completed write."""
    return get_file_size(spark, f"{path}/{SUCCESS_FLAG}") not in (
        None,
        len(_INCOMPLETE_MARKER),
    )


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise ``IncompleteFolderError`` if the folder is missing or partially written."""
    if not is_complete(spark, path):
        raise IncompleteFolderError(
            f"{path} is missing or half-written; run its job again"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only pass folders that the caller wrote during this run."""
    fs, hadoop_path = locate(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any paths are equal or nested, since overwriting one would destroy the other."""
    seen: list[str] = []
    for path in paths:
        prefix = qualify_path(spark, path).rstrip("/") + "/"
        if any(prefix.startswith(other) or other.startswith(prefix) for other in seen):
            raise FolderConflictError(
                f"these folders must not overlap: {', '.join(paths)}"
            )
        seen.append(prefix)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to two tasks per core instead of Spark's one task per subfolder."""
    return session_defaults(
        spark,
        {_LISTING_PARALLELISM_KEY: str(2 * spark.sparkContext.defaultParallelism)},
    )


def scan_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet files or folders with exactly the columns in ``schema``, matched by name."""
    with batched_listing(spark):
        return spark.read.schema(schema).parquet(*paths).select(schema.names)


def scan_parquet_files(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read Parquet like :func:`scan_parquet`, but without partition discovery."""
    with batched_listing(spark):
        df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    return coalesce_small_files(df.select(schema.names))


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files so that each task reads up to hundreds of them."""
    if (n_files := count_files(df)) < MANY_FILES_THRESHOLD:
        return df
    n_tasks = n_files // _FILES_PER_TASK + largest_input_bytes(df) // _BYTES_PER_TASK
    return df.coalesce(
        max(n_tasks, 2 * df.sparkSession.sparkContext.defaultParallelism)
    )


def read_folder(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read a job's output folder, raising if the write did not complete."""
    require_complete(spark, path)
    return scan_parquet(spark, schema, path)


def mark_incomplete(spark: SparkSession, path: str) -> None:
    """Invalidate a folder's success flag so that it is no longer read."""
    if is_complete(spark, path):
        write_text(spark, f"{path}/{SUCCESS_FLAG}", _INCOMPLETE_MARKER)


def write_folder(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite a folder with ``df`` without repartitioning."""
    mark_incomplete(df.sparkSession, path)
    _build_overwrite_writer(df, "static", partition_by).option(
        _MARK_SUCCESS_KEY, "true"
    ).parquet(path)


def begin_overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    """Start an overwrite by truncating a partitioned folder and leaving it incomplete."""
    mark_incomplete(df.sparkSession, path)
    _build_overwrite_writer(df.limit(0), "static", partition_by).option(
        _MARK_SUCCESS_KEY, "false"
    ).parquet(path)


def write_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _build_overwrite_writer(df, "dynamic", partition_by).parquet(path)


def _build_overwrite_writer(
    df: DataFrame, mode: str, partition_by: tuple[str, ...]
) -> DataFrameWriter:
    options = {"partitionOverwriteMode": mode, **NO_CHECKSUM_CONF}
    return df.write.mode("overwrite").options(**options).partitionBy(*partition_by)


def overwrite_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with ``df`` and read it back."""
    write_folder(df, path)
    return scan_parquet(df.sparkSession, df.schema, path)


def largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest input relation, or a very large default if unknown."""
    return max(
        int(relation.stats().sizeInBytes()) for relation in _get_input_relations(df)
    )


def largest_stored_bytes(df: DataFrame) -> int:
    """Return the largest known size among file-based input relations, or 0 if there is none."""
    file_relations = (
        relation
        for relation in _get_input_relations(df)
        if relation.nodeName() == "LogicalRelation"
    )
    sizes = (int(relation.stats().sizeInBytes()) for relation in file_relations)
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)


def _get_input_relations(df: DataFrame) -> list[JavaObject]:
    relations = df._jdf.queryExecution().analyzed().collectLeaves()
    return [relations.apply(i) for i in range(relations.size())]


def count_files(df: DataFrame) -> int:
    """Count the input files of ``df`` using Spark's cached file listing."""
    return len(df._jdf.inputFiles())
