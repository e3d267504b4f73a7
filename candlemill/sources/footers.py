"""Per-file schema validation using Parquet footers.

Spark reads a column that is missing from a file as null, which would let malformed input through
silently. To catch this, every file's footer is checked before the data is read.
"""

import json
import re
from collections.abc import Iterator, Sequence
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, StructType

from candlemill.errors import require_columns
from candlemill.schemas import LONG, STRING, TIMESTAMP_NTZ
from candlemill.sources import folders

# Metadata key for a partition column stored in the path (e.g. ``ticker=ABC``), not in the file.
FROM_FOLDER = "from_folder"


class FileLayout(NamedTuple):
    """A JSON-encoded schema shared by a group of files, with their count and an example path."""

    columns: str
    n_files: int
    example: str

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.columns))


def find_file_layouts(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> list[FileLayout]:
    """Return the distinct schemas of the required columns under ``path``, most common first.

    If a file is missing a required column, raise an error that names the file.
    """
    if (size := folders.get_file_size(spark, path)) is not None:
        length = (
            int.from_bytes(folders.read_bytes(spark, path, size - 8, 4), "little") + 8
        )
        footer = folders.read_bytes(
            spark, path, max(size - length, 0), min(length, size)
        )
        layouts = [
            FileLayout(
                _read_footer_columns(
                    pa.BufferReader(b"PAR1" + footer), "", required_cols
                ),
                1,
                path,
            )
        ]
    else:
        files_by_schema = describe_files(spark, path, required_cols).groupBy("columns")
        layouts = [
            FileLayout(*row)
            for row in files_by_schema.agg(count("*"), F.min("uri")).collect()
        ]
    for layout in layouts:
        require_columns(required_cols, layout.schema.names, unquote(layout.example))
    return sorted(layouts, key=lambda layout: -layout.n_files)


def describe_files(
    spark: SparkSession, folder: str, column_names: Sequence[str]
) -> DataFrame:
    """Return the ``uri`` of each file under ``folder`` and the requested ``columns`` it contains.

    Executors read the footers with Arrow, which must be able to open the folder's URI.
    """

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_schemas = []
            for uri in batch["uri"].to_pylist():
                # Arrow requires ASCII URIs and does not recognize the s3a or s3n schemes.
                arrow_uri = quote(re.sub(r"^s3[an]:", "s3:", uri), safe=punctuation)
                fs, file_path = FileSystem.from_uri(arrow_uri)
                with fs.open_input_file(file_path) as file:
                    file_schemas.append(_read_footer_columns(file, uri, column_names))
            yield batch.append_column("columns", pa.array(file_schemas, pa.string()))

    with folders.batched_listing(spark):
        files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    uris_df = folders.coalesce_small_files(files_df).select(
        col("_metadata.file_path").alias("uri")
    )
    return uris_df.mapInArrow(read_schemas, "uri string, columns string")


def _read_footer_columns(
    file: pa.NativeFile, uri: str, column_names: Sequence[str]
) -> str:
    """Return the Spark read schema, as JSON, of the requested columns found, in request order."""
    arrow_schema = pq.ParquetFile(file, coerce_int96_timestamp_unit="us").schema_arrow
    arrow_types = {field.name.lower(): field.type for field in arrow_schema}
    schema = StructType()
    for name in column_names:
        if name in arrow_types:
            schema.add(name, _to_spark_type(arrow_types[name]))
        elif f"/{name}=" in uri.lower():
            schema.add(name, STRING, metadata={FROM_FOLDER: True})
    return schema.json()


def _to_spark_type(arrow_type: pa.DataType) -> DataType:
    if pa.types.is_timestamp(arrow_type):
        return LONG if arrow_type.unit == "ns" else TIMESTAMP_NTZ
    if pa.types.is_dictionary(arrow_type):
        return _to_spark_type(arrow_type.value_type)
    return from_arrow_type(pa.int32() if pa.types.is_null(arrow_type) else arrow_type)
