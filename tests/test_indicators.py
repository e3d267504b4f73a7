"""Tests for the silver indicators and their underlying rolling statistics."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from candlemill.functions.numeric import ROUNDING_EPSILON, round_half_up
from candlemill.functions.recurrence import decayed_sums
from candlemill.functions.rolling import RollingStats
from candlemill.operators.indicators import SILVER_PERIODS, to_silver
from candlemill.queries.dataset import Dataset
from candlemill.schemas import BARS, INDICATORS
from candlemill.settings import IndicatorPeriods
from tests.comparing import assert_same_rows
from tests.made_up import make_bar, day, make_df, make_price_series


def collect_indicators(bars):
    return to_silver(bars).orderBy("date").select(INDICATORS.names).collect()


def test_short_series_uses_partial_windows(spark):
    assert collect_indicators(make_price_series(spark, A=[10, 11, 10.5, 10.5, 12])) == [
        (None, 10.0, 10.0, None, None, None, 100.0, None),
        (0.09531, 10.5, 10.5, 11.9142, 9.0858, 2.8284, 100.0, None),
        (-0.04652, 10.5, 10.5, 11.5, 9.5, 2.0, 66.67, 1.592),
        (0.0, 10.5, 10.5, 11.3165, 9.6835, 1.633, 66.67, 1.1477),
        (0.133531, 10.8, 10.8, 12.3166, 9.2834, 3.0332, 83.33, 1.3208),
    ]


def test_indicator_values_when_each_window_first_slides(spark):
    rows = collect_indicators(
        make_price_series(spark, A=[100 + n * n % 17 for n in range(1, 61)])
    )
    assert [rows[n] for n in (14, 20, 31, 50)] == [
        (-0.046957, 109.0, 109.0, 119.9022, 98.0978, 21.8043, 51.76, 1.0703),
        (0.062242, 108.25, 107.9048, 119.7093, 96.7907, 22.9186, 50.79, 0.937),
        (-0.046957, 108.25, 108.4688, 119.7093, 96.7907, 22.9186, 51.76, 1.0148),
        (-0.00995, 107.05, 108.14, 118.7924, 95.3076, 23.4848, 44.44, 0.9894),
    ]


def test_rsi_is_100_without_losses_and_0_without_gains(spark):
    assert collect_indicators(make_price_series(spark, A=[10, 10, 10]))[-1] == (
        0,
        10,
        10,
        10,
        10,
        0,
        100,
        0,
    )
    assert collect_indicators(make_price_series(spark, A=[12, 11, 10]))[-1] == (
        -0.09531,
        11,
        11,
        13,
        9,
        4,
        0,
        0.0932,
    )


def test_log_return_is_null_for_null_zero_and_negative_closes(spark):
    rows = (
        to_silver(make_price_series(spark, A=[10, None, 12, 0, 6, -8]))
        .orderBy("date")
        .collect()
    )
    assert [row.log_return for row in rows] == [None] * 6
    assert [row.sma_20 for row in rows] == [10, 10, 11, 7.3333, 7, 4]
    assert [row.rsi_14 for row in rows[:3]] == [100] * 3


def test_calendar_gaps_are_ignored_and_null_dates_sort_first(spark):
    sparse_rows = [
        make_bar("A", day(90), 12),
        make_bar("A", None, 10),
        make_bar("A", day(0), 9),
    ]
    assert collect_indicators(make_df(spark, BARS, sparse_rows)) == collect_indicators(
        make_price_series(spark, A=[10, 9, 12])
    )


def test_bar_affects_exactly_the_rows_whose_lookback_includes_it(spark):
    closes = [100.0 + n % 7 for n in range(70)]
    before = collect_indicators(make_price_series(spark, A=closes))
    after = collect_indicators(
        make_price_series(spark, A=[*closes[:5], 1e15, *closes[6:]])
    )
    changed_indices = [n for n in range(70) if before[n] != after[n]]
    assert changed_indices == list(range(5, 5 + SILVER_PERIODS.reach + 1))


def test_indicators_are_independent_of_future_bars_and_other_tickers(
    spark, small_market
):
    bars = Dataset(spark, small_market).closes()
    predicate = (col("ticker") == "ZEVQOR") & (
        isnull("date") | (col("date") < lit(day(0)))
    )
    assert_same_rows(
        to_silver(bars.filter(predicate)), to_silver(bars).filter(predicate)
    )


def test_indicators_stay_within_their_bounds(spark, small_market):
    silver = to_silver(Dataset(spark, small_market).closes())
    out_of_bounds = (
        "rsi_14 NOT BETWEEN 0 AND 100 OR sma_20 NOT BETWEEN bb_lower AND bb_upper"
    )
    assert silver.filter(out_of_bounds).isEmpty()


@pytest.mark.parametrize("length", [1, 2, 11, 14, 23, 90])
def test_rolling_statistics_match_a_direct_calculation(spark, length):
    noise = np.random.default_rng(length).normal(4000, 0.01, 130)
    closes = [
        None if n % 9 == 0 or 40 < n < 55 else float(x) for n, x in enumerate(noise)
    ]
    closes += [0.1] * 100
    rolling = RollingStats()
    stat_columns = {
        "mean": rolling.mean("close", length),
        "deviation": rolling.deviation("close", length),
        "covariance": rolling.covariance("close", "opposite", length),
    }
    bars = make_price_series(spark, A=closes).withColumn("opposite", -col("close"))
    for n, row in enumerate(rolling.add(bars, stat_columns).orderBy("date").collect()):
        window_closes = [
            close for close in closes[: n + 1][-length:] if close is not None
        ]
        assert row.mean == (
            pytest.approx(statistics.mean(window_closes), rel=1e-14)
            if window_closes
            else None
        )
        if len(window_closes) < 2:
            assert (row.deviation, row.covariance) == (None, None)
        else:
            assert row.deviation == pytest.approx(
                statistics.stdev(window_closes), rel=1e-8, abs=0
            )
            assert row.covariance == pytest.approx(
                -statistics.variance(window_closes), rel=1e-8
            )


def test_round_half_up_matches_spark_round(spark):
    ties_and_non_ties = (col("id") - 100_000) / lit(4e4) * F.pow(lit(3), col("id") % 8)
    df = spark.range(200_000).select(ties_and_non_ties.alias("x"))
    assert df.filter(
        round_half_up("x", 4) != F.round(col("x") + ROUNDING_EPSILON, 4)
    ).isEmpty()


def test_round_half_up_without_epsilon_and_near_zero(spark):
    df = spark.createDataFrame([(-1.005, -1e-7)], "tie double, tiny double")
    rounded_tie, zero = df.select(
        round_half_up("tie", 2, nudge=0), round_half_up("tiny", 2)
    ).first()
    assert (rounded_tie, math.copysign(1, zero)) == (-1.01, 1)


def test_decayed_sums_solve_the_recurrence():
    inputs = np.random.default_rng(0).normal(size=(100, 3))
    decays = np.array([0, 0.5, 0.99])
    sums = decayed_sums(inputs, decays)
    np.testing.assert_allclose(
        sums, inputs + decays * np.vstack([np.zeros(3), sums[:-1]])
    )


def test_periods_must_be_positive():
    with pytest.raises(ValueError, match="at least one bar"):
        IndicatorPeriods(rsi=0)
