"""Tests for the ten data quality checks and the underlying row-level validation rules."""

from dataclasses import replace
from datetime import date

import pytest

from candlemill.operators.cleaning import clean
from candlemill.operators.quality import quality_report, split_valid
from candlemill.queries.dataset import Dataset
from candlemill.schemas import BARS
from tests.comparing import assert_same_rows
from tests.made_up import LIMITS, make_bar, day, make_df


def get_failed_checks(bars, limits=LIMITS):
    report = quality_report(bars, limits).collect()
    failed = [row.check_name for row in report if not row.passed]
    assert [row.check_id for row in report] == list(range(1, 11))
    assert {row.all_passed for row in report} == {not failed}
    return failed


def make_load(spark, overrides):
    """Build 200 valid bars for one ticker and apply ``overrides`` to the first rows."""
    rows = [make_bar("A", day(n), high=None, low=None) for n in range(200)]
    for row, override in zip(rows, overrides):
        row.update(override)
    return make_df(spark, BARS, rows)


@pytest.mark.parametrize(
    ("changes", "failed"),
    [
        ([{"close": None}] * 2 + [{"volume": None}] * 10, []),
        (
            [{"date": date(2020, 1, 1)}, {"date": date(2024, 12, 31)}, {"date": None}],
            [],
        ),
        ([{"volume": 0}, {"high": 9.995}, {"close": 0.0011}, {"close": 4999.0}], []),
        ([{"close": None}] * 3, ["null_close"]),
        ([{"volume": None}] * 11, ["null_volume"]),
        ([{"close": 0.001}], ["price_range"]),
        ([{"close": 5000.0}], ["price_range"]),
        ([{"high": 11.0, "low": 12.0}], ["high_gte_low"]),
        ([{"high": 9.98}], ["high_gte_close"]),
        ([{"date": date(2019, 12, 31)}], ["date_range"]),
        ([{"ticker": None}], ["min_rows_per_ticker"]),
        (
            [{"date": date(2025, 1, 1), "volume": -1}],
            ["no_future_dates", "volume_positive"],
        ),
    ],
)
def test_each_check_fails_just_beyond_threshold(spark, changes, failed):
    assert get_failed_checks(make_load(spark, changes)) == failed


def test_empty_load_fails_only_row_count_check(spark):
    assert get_failed_checks(make_df(spark, BARS, [])) == ["row_count"]


def test_cleaned_bars_pass_range_checks(spark):
    assert (
        get_failed_checks(clean(make_load(spark, [{"high": 9.0, "low": 12.0}]))) == []
    )


def test_thresholds_are_configurable(spark):
    strict_limits = replace(
        LIMITS, run_date=day(100), max_close=10.0, min_rows_per_ticker=201
    )
    failed = get_failed_checks(make_load(spark, []), strict_limits)
    assert failed == ["price_range", "min_rows_per_ticker", "no_future_dates"]


def test_every_row_is_either_valid_or_invalid(spark, awkward_market):
    bars = clean(Dataset(spark, awkward_market).table("raw_bars"))
    valid_df, invalid_df = split_valid(bars, LIMITS)
    assert_same_rows(valid_df.unionByName(invalid_df.drop("reasons")), bars)
