"""Edge case tests for signals, recursive indicators and anomaly detection."""

from math import exp, log, sqrt

from candlemill.operators import irregularities, signals, smoothing
from tests.by_hand import assert_rows, make_silver_bars, make_single_ticker_bars
from tests.made_up import make_price_series


def test_screener_uses_latest_row_and_inclusive_rsi_thresholds(spark):
    silver = make_silver_bars(
        spark,
        "close sma_20 sma_50 rsi_14 bb_lower bb_width",
        ("A", 0, 1, 1, 2, 50, 0, 1),
        ("A", 1, 11, 3, 2, 70, 10, 4),
        ("B", 0, 5, 2, 2, 30, 5, 0),
        ("C", 0, 5, 1, 2, 69.99, None, None),
    )
    assert_rows(
        signals.screener(silver),
        ("A", 1, 11, 70, None, "up", "overbought", 0.25),
        ("B", 0, 5, 30, None, "flat", "oversold", None),
        ("C", 0, 5, 69.99, None, "down", "neutral", None),
    )


def test_equal_smas_do_not_trigger_crossover(spark):
    silver = make_single_ticker_bars(
        spark, sma_20=[5, 6, 5, 6, 5, 4, 7], sma_50=[5] * 7
    )
    assert_rows(
        signals.sma_crossovers(silver).select("date", "direction"),
        (5, "down"),
        (6, "up"),
    )


def test_breakout_is_first_close_strictly_outside_nonzero_width_bands(spark):
    bands = {
        "bb_upper": [12] * 7,
        "bb_lower": [8] * 7,
        "bb_width": [4, 4, 4, 4, 0, 4, 4],
    }
    result_df = signals.bollinger_breakouts(
        make_single_ticker_bars(spark, close=[13, 14, 7, 8, 13, 13, 12], **bands)
    )
    assert_rows(
        result_df.drop("ticker"),
        (0, "above", 13, 12),
        (2, "below", 7, 8),
        (5, "above", 13, 12),
    )


def test_squeeze_requires_125_prior_rows_with_strictly_wider_bands(spark):
    widths = [None, *[5] * 124, 4, 3, 3, *[5] * 19, 2]
    silver = make_single_ticker_bars(
        spark, bb_width=widths, close=[10] * 146 + [20, 30]
    )
    assert_rows(
        signals.bollinger_squeezes(silver),
        ("A", 126, 3, 4, log(2)),
        ("A", 147, 2, 3, None),
    )


def test_rsi_episodes_start_at_15th_row(spark):
    assert_rows(
        signals.rsi_episodes(
            make_single_ticker_bars(
                spark, rsi_14=[100] * 14 + [70, 80, 69.99, 75, 30, 20]
            )
        ),
        ("A", 14, 15, "overbought", 2, 80, False),
        ("A", 17, 17, "overbought", 1, 75, False),
        ("A", 18, 19, "oversold", 2, 20, True),
    )


def test_rsi_100_falls_in_top_bucket_and_zero_return_is_not_a_gain(spark):
    silver = make_single_ticker_bars(
        spark, rsi_14=[100, 90, 89.99, 0], close=[1, 4, 4, 2]
    )
    assert_rows(
        signals.rsi_forward_returns(silver, horizons=(1, 3)),
        (90, 1, 2, log(2), sqrt(2) * log(2), 0.5),
        (80, 1, 1, -log(2), None, 0),
        (90, 3, 1, log(2), None, 1),
    )


def test_crossover_rule_lags_signal_by_one_row(spark):
    silver = make_single_ticker_bars(
        spark, close=[1, 2, 6, 3, 12], sma_20=[6, 6, 5, 6, 6], sma_50=[5] * 5
    )
    assert_rows(signals.crossover_rule_returns(silver), ("A", 5, 3, 2, 2 * 3 * 4, 12))


def test_emas_are_seeded_with_first_close(spark):
    result_df = smoothing.ema_macd(make_price_series(spark, A=[10, 10 + 13 * 27]))
    assert_rows(result_df, ("A", 0, 10, 10, 0, 0), ("A", 1, 64, 36, 28, 5.6))


def test_wilder_indicators_start_at_15th_bar(spark):
    bars = make_price_series(
        spark, A=[10, 11] * 7 + [10, 25], FLAT=[3] * 15, SHORT=range(1, 15)
    )
    assert_rows(
        smoothing.wilder_rsi_atr(bars),
        ("A", 14, 50, 1),
        ("A", 15, 100 * 21.5 / 28, 2),
        ("FLAT", 14, 100, 0),
    )


def test_swing_requires_reversal_over_20_percent_and_uses_first_tied_peak(spark):
    result_df = smoothing.price_swings(
        make_price_series(spark, A=[90, 100, 100, 80, 79, 50, 60, 61, 70])
    )
    assert_rows(result_df, ("A", 1, "peak", 100, 4), ("A", 5, "trough", 50, 7))


def test_stale_run_requires_five_bars_and_null_volume_is_not_zero(spark):
    bars = make_single_ticker_bars(
        spark, close=[1] * 4 + [2] * 5 + [1], volume=[0] * 6 + [None, 5, 5, 0]
    )
    assert_rows(irregularities.stale_price_runs(bars), ("A", 4, 8, 5, 2, 2))


def test_outliers_require_30_returns_and_nonzero_dispersion(spark):
    # Ten log returns each of 0.01, 0 and -0.01, with the final return replaced by -0.2.
    log_prices = [0] + [0.01, 0.01, 0] * 9 + [0.01, 0.01, -0.19]
    closes = [exp(log_price) for log_price in log_prices]
    bars = make_price_series(spark, A=closes, SHORT=closes[1:], FLAT=[1] * 30 + [9])
    assert_rows(irregularities.return_outliers(bars), ("A", 30, exp(-0.19), -0.2, -20))


def test_unit_errors_include_reverting_jumps_but_not_stock_splits(spark):
    result_df = irregularities.find_unit_errors(
        make_price_series(spark, A=[5, 600, 7, 0.06, 5, 500, 500], B=[500, 5])
    )
    assert_rows(result_df, ("A", 1, 600, 5, 7, 6), ("A", 3, 0.06, 7, 5, 6))


def test_volume_spike_must_exceed_4x_average_of_20_prior_valid_volumes(spark):
    volumes = {
        "A": [0, 20] * 10 + [None, -1, 41],
        "EQUAL": [10] * 20 + [40],
        "YOUNG": [1] * 19 + [99],
    }
    rows = [
        (ticker, *day_and_volume)
        for ticker in volumes
        for day_and_volume in enumerate(volumes[ticker])
    ]
    assert_rows(
        irregularities.volume_spikes(make_silver_bars(spark, "volume", *rows)),
        ("A", 22, 41, 10, 4.1),
    )
