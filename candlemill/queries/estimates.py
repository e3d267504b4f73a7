"""Approximate queries that trade a small, known error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import similarity, sketches
from candlemill.operators.vectors import build_return_vectors
from candlemill.queries.dataset import Dataset
from candlemill.sources.folders import overwrite_and_read


def approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and estimate distinct ticker and bar counts per month and overall."""
    data = Dataset(spark, data_dir)
    monthly_sketches = overwrite_and_read(
        sketches.build_monthly_sketches(data.normalized()), data.work_path("summaries")
    )
    return sketches.estimate_load_profile(monthly_sketches)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per sector and year."""
    return sketches.return_quantiles(Dataset(spark, data_dir).usable_silver("sector"))


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 0.1% of the raw rows."""
    return sketches.find_frequent_tickers(Dataset(spark, data_dir).normalized())


def approx_comoving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with nearly identical returns across the whole market."""
    return similarity.similar_pairs(
        build_return_vectors(Dataset(spark, data_dir).usable_bars())
    )
