"""Read source text files with line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number

from candlemill.schemas import FEED_LINES


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` with its file path and 1-based line number.

    Lines are numbered within each input split and offset by the line count of preceding splits,
    so a large file is never processed by a single task.
    """
    split_key = ["file_name", "split_start"]
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = (
        lines_df.groupBy(split_key)
        .count()
        .select(
            *split_key,
            (F.sum("count").over(file_window) - col("count")).alias("offset")
        )
    )
    split_line_no = row_number().over(
        Window.partitionBy(split_key).orderBy("read_order")
    )
    numbered_df = lines_df.join(offsets_df, split_key).withColumn(
        "line_no", col("offset") + split_line_no
    )
    return numbered_df.select(FEED_LINES.names)
