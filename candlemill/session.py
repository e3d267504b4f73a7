"""Spark session setup for the CLI. Library functions use the caller's session."""

from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_count or spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session on ``master``, defaulting to the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("candlemill").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.adaptive.enabled": "true",
            # Capturing the Python call site of every expression doubles the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Jobs repeat the same steps, so cache the generated code to avoid recompiling it.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **settings,
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if is_local(spark):
        local_defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            "spark.sql.files.openCostInBytes": "1m",
        }
        for key, value in local_defaults.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark
