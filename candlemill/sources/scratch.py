"""Materialization and caching of reused intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from candlemill.session import is_local
from candlemill.sources import folders
from candlemill.sources.folders import (
    largest_input_bytes,
    locate,
    delete_owned_folder,
    overwrite_and_read,
)

_INPUT_BYTES_PER_FILE = 4 << 20
_intermediate_paths: ContextVar[list[str]] = ContextVar("made_on_the_way")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """A path that no other run uses, in the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_get_scratch_root(spark)}/candlemill-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage.

    The result survives executor loss. Unlike a checkpoint, it gives Spark accurate size statistics
    for choosing broadcast joins. The scratch folder is deleted when the application exits.
    """
    path = new_scratch_path(rows.sparkSession)
    materialized_df = overwrite_and_read(rows, path)
    fs, hadoop_path = locate(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    _intermediate_paths.get([]).append(path)
    return materialized_df


def repartition_by_input_size(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Hash-partition narrow ``rows`` into as few partitions as their input size requires.

    ``key_cols`` must not be skewed. This avoids writing a small result as many tiny files, each
    costing several file system calls. Upstream parallelism is unaffected.
    """
    n_files = 1 + largest_input_bytes(rows) // _INPUT_BYTES_PER_FILE
    return rows.repartition(pmod(xxhash64(*key_cols), lit(n_files)))


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete any intermediates it materialized."""
    paths: list[str] = []
    token = _intermediate_paths.set(paths)
    try:
        rows = compute()
    finally:
        _intermediate_paths.reset(token)
    result = materialize(rows)
    for path in paths:
        delete_owned_folder(rows.sparkSession, path)
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block and unpersist them on exit.

    The cache is populated eagerly so that its size is known. Lost partitions are recomputed.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def cache_if_many_files(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Wrap a reused scan in :func:`cached` if it reads many files, otherwise in a no-op context."""
    has_many_files = folders.count_files(df) >= folders.MANY_FILES_THRESHOLD
    return cached(df) if has_many_files else nullcontext(df)
