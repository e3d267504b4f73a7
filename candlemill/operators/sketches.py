"""Approximate aggregations using sketches whose size is independent of the input size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
    year,
)

from candlemill.functions.numeric import sum_or_zero
from candlemill.functions.text import sector_or_unknown
from candlemill.schemas import BAR_KEY

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# Number of groups used to pre-aggregate frequent-items sketches before the final merge.
_MERGE_GROUPS = 512


def build_monthly_sketches(bars: DataFrame) -> DataFrame:
    """Aggregate normalized bars into monthly row counts and HLL sketches of tickers and bar keys."""
    return (
        bars.dropna(subset=list(BAR_KEY))
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("ticker"), _HLL_LOG_REGISTERS).alias("tickers"),
            hll_sketch_agg(xxhash64(*BAR_KEY), _HLL_LOG_REGISTERS).alias("bars"),
        )
    )


def estimate_from_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge monthly sketches and estimate distinct counts, overall or by ``group_cols``."""
    return sketches.groupBy(*group_cols).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("tickers")).alias("approx_tickers"),
        hll_sketch_estimate(hll_union_agg("bars")).alias("approx_bars"),
    )


def estimate_load_profile(sketches: DataFrame) -> DataFrame:
    """Return the estimates for each month and for all months combined."""
    monthly = sketches.withColumn("period", date_format("month_start", "yyyy-MM"))
    overall = estimate_from_sketches(sketches).withColumn("period", lit("all"))
    return estimate_from_sketches(monthly, "period").unionByName(overall)


def return_quantiles(
    silver: DataFrame,
    percentiles: tuple[int, ...] = (1, 5, 50, 95, 99),
    rank_error: float = 2e-4,
) -> DataFrame:
    """Estimate daily return quantiles per sector and year, accurate to ``rank_error`` in rank."""
    probabilities = [pct / 100 for pct in percentiles]
    estimates = percentile_approx(
        "log_return", probabilities, math.ceil(1 / rank_error)
    )
    quantile_columns = {
        f"p{pct:02}": col("estimates")[i] for i, pct in enumerate(percentiles)
    }
    return (
        silver.filter(isnotnull("log_return"))
        .groupBy(sector_or_unknown().alias("sector"), year("date").alias("trade_year"))
        .agg(count("*").alias("n_returns"), estimates.alias("estimates"))
        .withColumns(quantile_columns)
        .drop("estimates")
    )


def find_frequent_tickers(bars: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all tickers with at least ``min_share`` of the rows, and none below half that share.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of all rows. It
    is sized to keep the error below ``0.25 * min_share``, and the cutoff is ``0.75 * min_share``.
    """
    n_counters = lit(math.ceil(16 / min_share))
    max_candidates = lit(math.ceil(2 / min_share))
    partial_sketches = (
        bars.filter(isnotnull("ticker"))
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            count("*").alias("n_rows"),
            call_function("approx_top_k_accumulate", col("ticker"), n_counters).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant: a global aggregate runs on empty input, and Spark cannot merge zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_rows").alias("total_rows"),
        call_function("approx_top_k_combine", col("sketch"), n_counters).alias(
            "sketch"
        ),
    )
    top_tickers = call_function("approx_top_k_estimate", col("sketch"), max_candidates)
    return merged.select(
        inline(top_tickers).alias("ticker", "approx_rows"), "total_rows"
    ).filter(col("approx_rows") >= 0.75 * min_share * col("total_rows"))
