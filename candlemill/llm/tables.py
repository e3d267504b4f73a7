"""Required columns and a reader for the corpus input tables."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.errors import require_columns

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the ``<name>.parquet`` file or folder and validate the required ones."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    require_columns(COLUMNS[name], df.columns, path)
    return df
