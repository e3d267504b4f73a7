"""Tests for market-wide aggregates, risk measures and portfolios on hand-computed examples."""

from math import log, sqrt

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from candlemill.models.least_risk import min_variance_weights
from candlemill.operators import market, risk
from candlemill.operators.backtest import backtest_trend_portfolio
from candlemill.operators.vectors import build_return_vectors
from candlemill.schemas import SECTOR_MAP, TRADING_DAYS
from tests.by_hand import assert_rows, make_silver_bars, make_partial_df
from tests.made_up import make_price_series


def make_sector_map(spark, **sector_by_ticker):
    return make_partial_df(
        spark, SECTOR_MAP, "ticker sector", *sector_by_ticker.items()
    )


def prices_from_log_returns(*log_returns):
    return np.exp(np.cumsum([0, *log_returns]))


def test_breadth_counts_null_return_as_neither_up_down_nor_flat(spark):
    rows = [
        ("A", 0, 0.1, 2, 1),
        ("B", 0, None, 2, 2),
        ("A", 1, -0.1, 1, 2),
        ("B", 1, -0.2, 1, 2),
    ]
    silver = make_silver_bars(
        spark, "log_return close sma_50", *rows, ("C", 1, 0, 3, 2)
    )
    assert_rows(
        market.market_breadth(silver),
        (0, 2, 1, 0, 0, 1, 0.5),
        (1, 3, 0, 2, 1, -1, 1 / 3),
    )


def test_top_movers_breaks_ties_by_ticker_in_code_point_order(spark):
    returns = {"a": 0.1, "Z": 0.1, "M": 0.2, "DOWN": -0.3, "FLAT": 0, "NEW": None}
    silver = make_silver_bars(
        spark,
        "log_return",
        *((ticker, 0, log_return) for ticker, log_return in returns.items())
    )
    result = market.top_movers(silver, places=2).select("side", "place", "ticker")
    assert_rows(result, ("gainer", 1, "M"), ("gainer", 2, "Z"), ("loser", 1, "DOWN"))


def test_equal_volatilities_share_a_rank(spark):
    rows = [
        ("A", 0, "Ores", 0.3),
        ("B", 0, None, 0.3),
        ("C", 0, "Ores", 0.1),
        ("D", 0, "Ores", None),
    ]
    assert_rows(
        market.volatility_ranks(
            make_silver_bars(spark, "sector volatility_30d", *rows)
        ),
        ("A", 0, "Ores", 0.3, 1, 1, 1),
        ("B", 0, "Unknown", 0.3, 1, 1, 1),
        ("C", 0, "Ores", 0.1, 3, 2, 1 / 3),
    )


def test_sector_index_compounds_mean_log_returns(spark):
    bars = make_price_series(spark, A=[1, 2, 1], B=[1, 8], C=[3, 1])
    assert_rows(
        market.sector_index(bars, make_sector_map(spark, A="Ores", B="Ores")),
        ("Ores", 1, 2, log(4), 400),
        ("Ores", 2, 1, -log(2), 200),
        ("Unknown", 1, 1, -log(3), 100 / 3),
    )


def test_sector_rotation_interpolates_median_and_requires_consecutive_months(spark):
    rows = [("A", 0, 10), ("A", 31, 99), ("A", 40, 10), ("B", 0, 10), ("B", 31, 20)]
    rows += [("C", 0, 2), ("C", 31, 3), ("C", 60, 6), ("C", 121, 1), ("C", 152, 4)]
    assert_rows(
        market.sector_rotation(
            make_silver_bars(spark, "close", *rows),
            make_sector_map(spark, A="Ores", B="Ores"),
        ),
        ("Ores", 31, 2, 0.5, 1, None),
        ("Unknown", 31, 1, 0.5, 2, None),
        ("Unknown", 60, 1, 1, 1, 2),
        ("Unknown", 152, 1, 3, 1, None),
    )


def test_three_tickers_fall_into_first_second_and_fourth_quintiles(spark):
    rows = [(ticker, 0, 1) for ticker in "ABC"] + [
        ("A", 182, 3),
        ("B", 182, 2),
        ("C", 182, 2),
    ]
    assert_rows(
        market.momentum_quintiles(
            make_silver_bars(spark, "close", *rows, ("C", 213, 4))
        ),
        (182, 1, 1, 2, 0, None),
        (182, 2, 1, 2, 1, log(2)),
        (182, 4, 1, 3, 0, None),
    )


def test_rollup_sums_turnover_and_counts_distinct_tickers(spark):
    rows = [
        ("A", 0, 2, 10),
        ("A", 31, 3, 10),
        ("B", 31, 5, 0),
        ("C", 0, 9, -1),
        ("C", 1, 9, None),
    ]
    assert_rows(
        market.turnover_rollup(make_silver_bars(spark, "close volume", *rows)),
        ("month", "Unknown", 2024, 1, 1, 1, 10, 20),
        ("month", "Unknown", 2024, 2, 2, 2, 10, 30),
        ("year", "Unknown", 2024, None, 3, 2, 20, 50),
        ("sector", "Unknown", None, None, 3, 2, 20, 50),
        ("all", None, None, None, 3, 2, 20, 50),
    )


def test_max_drawdown_picks_earliest_tie_and_recovers_at_peak_price(spark):
    assert_rows(
        risk.max_drawdown(
            make_price_series(spark, A=[6, 8, 8, 4, 8, 4], B=[4, 3], C=[1, 1, 2])
        ),
        ("A", 0.5, 1, 3, 4),
        ("B", 0.25, 0, 1, None),
        ("C", 0, None, None, None),
    )


def test_value_at_risk_tail_includes_second_loss_at_21_returns(spark):
    returns = [-0.3, -0.1, 0.4] + [0] * 18
    assert_rows(
        risk.value_at_risk(
            make_price_series(
                spark,
                A=prices_from_log_returns(*returns),
                B=prices_from_log_returns(*returns[:20]),
                C=prices_from_log_returns(*returns[:19]),
            )
        ),
        ("A", 2024, 21, 0.1, 0.2, sqrt(0.26 / 20 * 252)),
        ("B", 2024, 20, 0.3, 0.3, sqrt(0.26 / 19 * 252)),
    )


def test_rolling_beta_requires_60_returns(spark):
    bars = make_price_series(
        spark,
        A=prices_from_log_returns(*[0.04, -0.04] * 30),
        B=prices_from_log_returns(*[-0.01, 0.01] * 30),
        C=[1] * 61,
    )
    assert_rows(
        risk.rolling_beta(bars), ("A", 60, 4, 1), ("B", 60, -1, -1), ("C", 60, 0, None)
    )


def test_correlations_require_30_overlapping_days_and_nonzero_variance(spark):
    returns = np.array([0.1, -0.1] * 15)
    bars = make_price_series(
        spark,
        A=prices_from_log_returns(*returns),
        B=prices_from_log_returns(*-2 * returns),
        C=[0.5] * 31,
        D=9 * prices_from_log_returns(*returns[1:]),
    )
    result = risk.sector_correlation(
        bars, make_sector_map(spark, A="a", B="Z", C="Flat")
    )
    assert_rows(
        result, ("Z", "a", 30, -1), ("Flat", "Z", 30, None), ("Flat", "a", 30, None)
    )
    assert_rows(
        risk.top_traded_correlation(bars, n_tickers=3), ("A", "B", 30, -0.6 / 29, -1)
    )


def test_uncorrelated_tickers_are_weighted_by_inverse_variance(spark):
    vectors = build_return_vectors(
        make_price_series(
            spark,
            A=prices_from_log_returns(0.1, 0),
            B=prices_from_log_returns(0, 0.5),
            C=prices_from_log_returns(0.2, 0),
        ),
        2,
    )
    result = min_variance_weights(vectors).withColumn("weight", F.round("weight", 6))
    annualization_factor = sqrt(126)
    min_volatility = sqrt(0.008 * 126)
    assert_rows(
        result,
        ("A", 0.1 * annualization_factor, 0.8, min_volatility),
        ("B", 0.2 * annualization_factor, 0.2, min_volatility),
        ("C", 0.2 * annualization_factor, 0, min_volatility),
    )


def test_backtest_charges_for_rebalancing_drifted_weights_and_forward_fills_prices(
    spark,
):
    # A closes above its SMA before the first two rebalances, so it is bought at both. B has no bar
    # on the second rebalance date, but has one on an earlier closed day. C only touches its SMA.
    rows = [
        ("A", 30, 9, 1),
        ("A", 31, 10, 1),
        ("A", 32, 20, 1),
        ("A", 60, 30, 99),
        ("A", 91, 15, 1),
    ]
    rows += [
        ("B", 30, 4, 1),
        ("B", 31, 5, 1),
        ("B", 40, 10, 1),
        ("C", 30, 1, 1),
        ("C", 31, 2, 1),
    ]
    bars = make_silver_bars(spark, "close sma_50", *rows, ("A", 92, 99, 1)).withColumn(
        "price", col("close")
    )
    trading_days = make_partial_df(
        spark, TRADING_DAYS, "trade_date", *zip([29, 30, 31, 32, 60, 61, 91, 92, 93])
    )
    march_value = 0.999 * (3 + 2) / 2 * (1 - 0.001 * 0.8)
    assert_rows(
        backtest_trend_portfolio(bars, trading_days),
        (30, 1, 0, 0),
        (31, 0.999, 1, 2),
        (32, 0.999 * 1.5, 0, 2),
        (60, march_value, (1 - 0.6) + 0.4, 1),
        (61, march_value, 0, 1),
        (91, march_value / 2 * 0.999, 1, 0),
        (92, march_value / 2 * 0.999, 0, 0),
    )
