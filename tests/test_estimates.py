"""Tests that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import exp, floor, rand

from candlemill.operators import sketches
from candlemill.queries import estimates
from candlemill.queries.index import expected_sql
from tests.comparing import run_sql


@pytest.fixture(params=["awkward_market", "medium_market"])
def market(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_per_month_and_overall(spark, market):
    bars = (
        run_sql(expected_sql("normalized_bars"), market)
        .to_pandas()[["ticker", "date"]]
        .dropna()
    )
    bars_by_period = {
        "all": bars,
        **dict(list(bars.groupby(bars.date.map(lambda day: f"{day:%Y-%m}")))),
    }
    actual = estimates.approx_load_profile(spark, market).collect()
    assert sorted(row.period for row in actual) == sorted(bars_by_period)
    for period, n_rows, n_tickers, n_bars in actual:
        assert n_rows == len(bars_by_period[period])
        assert n_tickers == pytest.approx(
            bars_by_period[period].ticker.nunique(), rel=0.05
        )
        assert n_bars == pytest.approx(
            len(bars_by_period[period].drop_duplicates()), rel=0.05
        )


def test_quantiles_are_within_rank_error_bound(spark, market):
    silver = (
        run_sql(expected_sql("usable_silver"), market)
        .to_pandas()
        .dropna(subset="log_return")
    )
    groups = silver.groupby(
        [silver.sector.fillna("Unknown"), silver.date.map(lambda d: d.year)]
    )
    actual = estimates.approx_return_quantiles(spark, market).collect()
    assert len(actual) == len(groups)
    for sector, year, n, *quantiles in actual:
        returns = groups.get_group((sector, year)).log_return
        assert n == len(returns)
        assert quantiles == sorted(quantiles)
        for probability, value in zip([0.01, 0.05, 0.5, 0.95, 0.99], quantiles):
            assert (returns < value).sum() <= (probability + 0.002) * n + 1
            assert (returns <= value).sum() >= (probability - 0.002) * n - 1


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {row.ticker for row in actual} >= {
        t for t, n in exact_counts.items() if n >= 0.001 * total
    }
    for ticker, estimate, total_rows in actual:
        assert total_rows == total
        assert exact_counts[ticker] >= 0.0005 * total
        assert abs(estimate - exact_counts[ticker]) <= 0.0005 * total


def test_finds_heavy_hitters_in_market_data(spark, market):
    tickers = run_sql(expected_sql("normalized_bars"), market).to_pandas().ticker
    actual = estimates.approx_heavy_tickers(spark, market).collect()
    assert_heavy_hitters(actual, tickers.value_counts().to_dict())


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    rank = floor(exp(rand(0) * np.log(1e9)))
    bars = spark.range(600_000, numPartitions=5).select(
        rank.cast("string").alias("ticker")
    )
    exact_counts = bars.toArrow().to_pandas().ticker.value_counts().to_dict()
    assert len(exact_counts) > 200_000
    assert_heavy_hitters(sketches.find_frequent_tickers(bars).collect(), exact_counts)
