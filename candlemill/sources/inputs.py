"""Readers for provider data and manually maintained lists in Parquet, ORC, JSON or CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from candlemill.errors import require_columns
from candlemill.sources.folders import exists, scan_parquet
from candlemill.sources.footers import find_file_layouts

FORMATS = ("parquet", "orc", "json", "csv")
# Columns that an input may omit.
_OPTIONAL_COLUMNS = ("adj_close", "bar", "message", "note")


def find_table(spark: SparkSession, folder: str, name: str) -> str:
    """Return the first existing ``<name>.<format>`` path in ``folder``, defaulting to Parquet."""
    paths = [f"{folder}/{name}.{file_format}" for file_format in FORMATS]
    return next((path for path in paths if exists(spark, path)), paths[0])


def read_table(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read a file or folder, inferring the format from its extension.

    The read fails on a missing required column or a malformed value.
    """
    file_format = path.rpartition(".")[2]
    if file_format == "csv":
        return _read_csv(spark, schema, path)
    if file_format in ("orc", "json"):
        source_cols = spark.read.load(path, file_format, mergeSchema=True).columns
        # An empty JSON file has no columns to validate.
        if source_cols:
            require_columns(
                required_columns(schema), [name.lower() for name in source_cols], path
            )
        return spark.read.load(path, file_format, schema, mode="FAILFAST")
    find_file_layouts(spark, path, required_columns(schema))
    return scan_parquet(spark, schema, path)


def required_columns(schema: StructType) -> list[str]:
    """Return the columns in ``schema`` that an input must provide."""
    return [name for name in schema.names if name not in _OPTIONAL_COLUMNS]


def _read_csv(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read CSV columns by header name; a schema passed to the reader would match by position."""
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    source_cols = [name.lower() for name in raw_df.columns]
    require_columns(required_columns(schema), source_cols, path)
    padded_df = raw_df.withColumns(
        {name: lit(None) for name in schema.names if name not in source_cols}
    )
    return padded_df.select([col(field.name).cast(field.dataType) for field in schema])
