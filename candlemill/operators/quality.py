"""Data quality rules and reports for normalized bars."""

from collections.abc import Callable, Mapping
from operator import ge, gt, le
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from candlemill.functions.clock import date_literal
from candlemill.functions.numeric import sum_or_zero
from candlemill.settings import QualityLimits

# Rules that reject a row in a strict load, in the order they are reported.
REJECTION_RULES = (
    "null_ticker",
    "null_date",
    "null_close",
    "price_range",
    "high_gte_low",
    "date_range",
    "no_future_dates",
    "volume_positive",
)


def build_violation_conditions(limits: QualityLimits) -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    close = col("close")
    high = col("high")
    date = col("date")
    return {
        "null_ticker": isnull("ticker"),
        "null_date": date.isNull(),
        "null_close": close.isNull(),
        "null_volume": isnull("volume"),
        "price_range": ~is_price_in_range(close, limits),
        "high_gte_low": high < col("low"),
        "high_gte_close": high < close - limits.price_tolerance,
        "date_range": date < date_literal(limits.min_date),
        "no_future_dates": date > date_literal(limits.run_date),
        "volume_positive": col("volume") < 0,
    }


def is_price_in_range(price: Column, limits: QualityLimits) -> Column:
    """Return whether a price is strictly between the configured bounds."""
    return (price > limits.min_close) & (price < limits.max_close)


def filter_usable_bars(bars: DataFrame, limits: QualityLimits) -> DataFrame:
    """Keep bars usable for analysis: those with a non-null ticker and an in-range date and close."""
    date_in_range = col("date").between(
        date_literal(limits.min_date), date_literal(limits.run_date)
    )
    return bars.filter(
        isnotnull("ticker") & date_in_range & is_price_in_range(col("close"), limits)
    )


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def split_valid(bars: DataFrame, limits: QualityLimits) -> tuple[DataFrame, DataFrame]:
    """Split bars into valid and rejected rows, adding ``reasons`` to the rejected ones."""
    conditions = build_violation_conditions(limits)
    flagged = bars.withColumn(
        "reasons",
        concat_true_condition_names({n: conditions[n] for n in REJECTION_RULES}),
    )
    is_valid = col("reasons") == ""
    return flagged.filter(is_valid).drop("reasons"), flagged.filter(~is_valid)


def find_violations(bars: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return one row per bar and violated rule, with the rule name in ``rule``."""
    violated_rules = array(
        *(when(cond, name) for name, cond in build_violation_conditions(limits).items())
    )
    return bars.select(explode(violated_rules).alias("rule"), "*").filter(
        isnotnull("rule")
    )


def null_rates() -> dict[str, Column]:
    """Return the close and volume null rates, computed from per-rule violation count columns."""
    return {
        "null_close_rate": try_divide("null_close", "n_rows"),
        "null_volume_rate": try_divide("null_volume", "n_rows"),
    }


def null_rate_failures(limits: QualityLimits) -> Column:
    """Return the names of the null-rate checks that the violation counts fail; empty if none."""
    rates = null_rates()
    return concat_true_condition_names(
        {
            "null_close": rates["null_close_rate"] > limits.max_null_rate_close,
            "null_volume": rates["null_volume_rate"] > limits.max_null_rate_volume,
        }
    )


def _count_violations_by_ticker(
    bars: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    return bars.groupBy("ticker").agg(
        count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def compute_load_metrics(bars: DataFrame, limits: QualityLimits) -> DataFrame:
    """Compute a load's size, date range and violation counts as one row, in a single scan."""
    conditions = build_violation_conditions(limits)
    return _count_violations_by_ticker(bars, conditions).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        count("*").alias("n_tickers"),
        count_if(col("n_rows") < limits.min_rows_per_ticker).alias("n_thin_tickers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(sum_or_zero(name).alias(name) for name in conditions),
    )


class _QualityCheck(NamedTuple):
    name: str
    observed: Column
    passes: Callable[[Column, Column], Column] = le
    threshold: Column | float = 0

    def verdict(self, check_id: int) -> Column:
        passed = self.passes(self.observed, lit(self.threshold))
        return struct(
            lit(check_id).alias("check_id"),
            lit(self.name).alias("check_name"),
            self.observed.cast("double").alias("observed"),
            lit(self.threshold).cast("double").alias("threshold"),
            coalesce(passed, lit(True)).alias("passed"),
        )


def evaluate_quality_checks(metrics: DataFrame, limits: QualityLimits) -> DataFrame:
    """Run the ten checks on the :func:`compute_load_metrics` row, adding ``all_passed`` to each.

    Dates are reported as days since the Unix epoch. A null metric, as in an empty load, passes.
    """
    rates = null_rates()
    earliest_allowed = unix_date(date_literal(limits.min_date))
    checks = [
        _QualityCheck("row_count", col("n_rows"), gt),
        _QualityCheck(
            "null_close", rates["null_close_rate"], le, limits.max_null_rate_close
        ),
        _QualityCheck(
            "null_volume", rates["null_volume_rate"], le, limits.max_null_rate_volume
        ),
        _QualityCheck("price_range", col("price_range")),
        _QualityCheck("high_gte_low", col("high_gte_low")),
        _QualityCheck("high_gte_close", col("high_gte_close")),
        _QualityCheck("date_range", unix_date("first_date"), ge, earliest_allowed),
        _QualityCheck("min_rows_per_ticker", col("n_thin_tickers")),
        _QualityCheck("no_future_dates", col("no_future_dates")),
        _QualityCheck("volume_positive", col("volume_positive")),
    ]
    results = array(
        *(check.verdict(check_id) for check_id, check in enumerate(checks, start=1))
    )
    return metrics.select(results.alias("verdicts")).select(
        inline("verdicts"), array_min("verdicts.passed").alias("all_passed")
    )


def quality_report(bars: DataFrame, limits: QualityLimits) -> DataFrame:
    """Run the ten quality checks on a load and return one row per check."""
    return evaluate_quality_checks(compute_load_metrics(bars, limits), limits)


def quality_by_ticker(bars: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return each ticker's violation counts and whether it would pass as a standalone load."""
    counts = {
        "n_bad_price": col("price_range"),
        "n_high_below_low": col("high_gte_low"),
        "n_high_below_close": col("high_gte_close"),
        "n_too_early": col("date_range"),
        "n_future": col("no_future_dates"),
        "n_negative_volume": col("volume_positive"),
    }
    passed = (
        (col("n_rows") >= limits.min_rows_per_ticker)
        & (null_rate_failures(limits) == "")
        & (greatest(*counts.values()) == 0)
    )
    report_columns = {**null_rates(), **counts, "passed": passed}
    per_ticker = _count_violations_by_ticker(bars, build_violation_conditions(limits))
    return per_ticker.withColumns(report_columns).select(
        "ticker", "n_rows", *report_columns
    )
