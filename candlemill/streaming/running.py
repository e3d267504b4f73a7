"""Utilities for reading file streams and running streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from candlemill.sources.folders import get_file_size, session_defaults

# Process a backlog in bounded micro-batches so an interruption does not lose all progress.
FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    schema: StructType,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema."""
    if get_file_size(spark, path) is not None:
        # The file source only accepts directories and globs, so pass a single file as a glob.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    return spark.readStream.load(
        path, "parquet", schema, maxFilesPerTrigger=files_per_batch
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start. Call ``result`` at any time to read its output."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    preferred_settings: Mapping[str, str] = field(default_factory=dict)

    def run_to_end(self, checkpoint_path: str) -> DataFrame:
        """Process all data available since the checkpoint and return the result."""
        query = self._start(self.writer.trigger(availableNow=True), checkpoint_path)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def run_every(self, interval: str, checkpoint_path: str) -> StreamingQuery:
        """Start the query with a processing-time trigger interval, such as ``1 minute``."""
        return self._start(
            self.writer.trigger(processingTime=interval), checkpoint_path
        )

    def _start(self, writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
        # A streaming query snapshots the session configuration when it starts.
        with session_defaults(self.spark, self.preferred_settings):
            return writer.start(checkpointLocation=checkpoint_path)
