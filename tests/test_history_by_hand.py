"""Tests for calendar, corporate action, revision and feed operators on hand-computed examples."""

from math import exp, log, sqrt

import pytest

from candlemill.operators import calendars, corporate, feed
from candlemill.schemas import (
    BAR_UPDATES,
    BARS,
    CORPORATE_ACTIONS,
    FEED_BARS,
    FETCH_ERRORS,
    TICKER_RENAMES,
    TRADING_DAYS,
)
from tests.by_hand import (
    assert_rows,
    make_silver_bars,
    make_single_ticker_bars,
    make_partial_df,
)
from tests.made_up import day


def make_trading_days(spark, *days):
    return make_partial_df(spark, TRADING_DAYS, "trade_date", *zip(days))


def make_corporate_actions(spark, *rows):
    rows_with_ids = [(action_id, *row) for action_id, row in enumerate(rows)]
    return make_partial_df(
        spark, CORPORATE_ACTIONS, "action_id ticker ex_date kind amount", *rows_with_ids
    )


def test_closed_day_bar_is_forward_filled_and_ends_gap(spark):
    bars = make_silver_bars(
        spark, "close", ("A", 3, 1), ("A", 5, 2), ("A", 9, 3), ("B", 7, 4), ("C", 11, 5)
    )
    trading_days = make_trading_days(spark, 2, 3, 4, 7, 8, 9, 10)
    assert_rows(
        calendars.fill_calendar(bars.filter("ticker = 'A'"), trading_days).drop(
            "ticker"
        ),
        (3, 1, 3, False),
        (4, 1, 3, True),
        (7, 2, 5, True),
        (8, 2, 5, True),
        (9, 3, 9, False),
    )
    assert_rows(
        calendars.calendar_gaps(bars, trading_days), ("A", 4, 4, 1), ("A", 7, 8, 2)
    )
    assert_rows(
        calendars.find_closed_day_bars(bars.select("ticker", "date"), trading_days),
        ("A", 5),
    )
    assert_rows(
        calendars.daily_coverage(bars, make_trading_days(spark, 2, 3, 7, 9, 10)),
        (2, 0, 0, None),
        (3, 1, 1, 1),
        (7, 2, 1, 0.5),
        (9, 1, 1, 1),
        (10, 0, 0, None),
    )


def test_resample_starts_weeks_on_monday_and_skips_null_and_negative_values(spark):
    rows = [
        ("A", 0, None, 5, 2, 3, -9),
        ("A", 6, 4, 7, None, 6, 10),
        ("A", 7, 8, 9, 1, 2, None),
    ]
    assert_rows(
        calendars.period_bars(
            make_silver_bars(spark, "open high low close volume", *rows)
        ),
        ("A", "week", 0, 4, 7, 2, 6, 10, 2),
        ("A", "week", 7, 8, 9, 1, 2, None, 1),
        ("A", "month", 0, 4, 9, 1, 2, 10, 3),
    )


def test_trailing_return_uses_latest_bar_on_or_before_lookback_date(spark):
    bars = make_silver_bars(
        spark, "close", ("A", 0, 1), ("A", 6, 2), ("A", 7, 4), ("A", 36, 8)
    )
    assert_rows(
        calendars.trailing_returns(bars).drop("ticker"),
        (0, None, None, None),
        (6, None, None, None),
        (7, 3, None, None),
        (36, 1, 3, None),
    )


def test_year_high_low_looks_back_364_days_and_tie_is_not_new_high(spark):
    bars = make_silver_bars(
        spark, "close", ("A", 0, 9), ("A", 364, 5), ("A", 365, 6), ("A", 366, 6)
    )
    assert_rows(
        calendars.year_high_low(bars).drop("ticker"),
        (0, 9, 9, False, False),
        (364, 9, 5, False, True),
        (365, 6, 5, True, False),
        (366, 6, 5, False, False),
    )


def test_adjust_prices_nulls_open_high_low_when_close_is_zero(spark):
    rows = [(8, 12, 6, 10, 5), (8, 12, 6, 10, None), (8, 12, 6, 0, 4)]
    adjusted = feed.adjust_prices(
        make_partial_df(spark, FEED_BARS, "open high low close adj_close", *rows)
    )
    prices = adjusted.select("open", "high", "low", "close")
    assert_rows(prices, (4, 6, 3, 5), (8, 12, 6, 10), (None, None, None, 4))


def test_failure_reasons_uses_latest_error_message_even_if_null(spark):
    # The error messages are synthetic.
    rows = [
        ("A", 1, "z"),
        ("A", 1, "z"),
        ("A", 2, None),
        ("B", 1, "a\nb"),
        ("B", 1, "Z"),
        ("B", 1, None),
    ]
    errors = make_partial_df(
        spark, FETCH_ERRORS, "symbol failed_at message", *rows, ("UNASKED", 1, "x")
    )
    statuses = [("A", "error"), ("B", "error"), ("C", "empty"), ("D", "ok")]
    result = feed.failure_reasons(
        spark.createDataFrame(statuses, ["symbol", "status"]), errors
    )
    assert_rows(
        result.selectExpr("symbol", "n_errors", "date(last_failed_at)", "last_message"),
        ("A", 2, 2, None),
        ("B", 3, 1, "a\nb"),
        ("C", 0, None, None),
    )


def test_closed_day_dividend_adjustment_uses_previous_close(spark):
    bars = make_silver_bars(
        spark, "close", ("A", 3, 40), ("A", 4, 20), ("A", 7, 18), ("A", 8, 19)
    )
    amended_splits = [
        ("A", 4, "split", 10),
        ("A", 4, "split", 2),
        ("A", 7, "split", 3),
        ("A", 7, "split", 0),
    ]
    dividends = [
        ("A", 5, "dividend", 2),
        ("A", 8, "dividend", 18),
        ("A", None, "dividend", 1),
    ]
    assert_rows(
        corporate.adjust_for_corporate_actions(
            bars, make_corporate_actions(spark, *amended_splits, *dividends)
        ).drop("ticker"),
        (3, 40, 0.45, 18),
        (4, 20, 0.9, 18),
        (7, 18, 1, 18),
        (8, 19, 1, 19),
    )


def test_splits_in_same_gap_are_checked_against_same_price_ratio(spark):
    bars = make_silver_bars(spark, "close", ("A", 1, 60), ("A", 7, 30), ("A", 8, 29))
    splits = [
        ("A", ex_date, "split", ratio)
        for ex_date, ratio in [(0, 2), (5, 10), (7, 0.2), (8, 2), (9, 2)]
    ]
    assert_rows(
        corporate.check_splits_against_prices(
            bars, make_corporate_actions(spark, *splits)
        ).drop("ticker"),
        (0, 2, None, None),
        (5, 10, 2, True),
        (7, 0.2, 2, True),
        (8, 2, 30 / 29, False),
        (9, 2, None, None),
    )


def test_event_study_aligns_to_first_bar_on_or_after_ex_date(spark):
    log_prices = {0: 0, 1: 0.2, 4: 0.6}
    rows = [
        ("A", day_offset, exp(log_price))
        for day_offset, log_price in log_prices.items()
    ]
    bars = make_silver_bars(
        spark, "close", *rows, *(("B", day_offset, 1) for day_offset in log_prices)
    )
    events = [("A", day_offset, "split", None) for day_offset in (0, 1, 2, 2, 5, None)]
    assert_rows(
        corporate.event_study(bars, make_corporate_actions(spark, *events)),
        ("split", -1, 1, 0.1, None, 0.1),
        ("split", 0, 2, 0.15, sqrt(0.005), 0.25),
        ("split", 1, 1, 0.2, None, 0.45),
    )


def test_sector_history_ignores_unknown_sectors_and_starts_new_period_on_each_change(
    spark,
):
    bars = make_single_ticker_bars(
        spark, sector=["Ores", "Unknown", None, "", "Ores", "ORES", "Ores"]
    )
    result = corporate.sector_history(bars).drop("ticker")
    assert_rows(result, (0, 5, "Ores", 2), (5, 6, "ORES", 1), (6, None, "Ores", 1))


def test_merge_renamed_tickers_prefers_newer_ticker_and_ignores_cycles(spark):
    rename_rows = [
        ("A", "X", 0),
        ("A", "B", 1),
        ("B", "C", 2),
        ("P", "Q", 0),
        ("Q", "P", 1),
    ]
    renames = make_partial_df(
        spark, TICKER_RENAMES, "old_ticker new_ticker effective_date", *rename_rows
    )
    bars = make_silver_bars(
        spark, "close", ("A", 0, 1), ("A", 1, 9), ("B", 1, 2), ("C", 2, 8), ("P", 0, 5)
    )
    assert_rows(
        corporate.merge_renamed_tickers(bars, renames),
        ("C", 0, "A", 1, None),
        ("C", 1, "B", 2, log(2)),
        ("C", 2, "C", 8, log(4)),
        ("P", 0, "P", 5, None),
    )
