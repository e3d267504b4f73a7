"""Numeric expressions that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    covar_pop,
    expr,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
)

# Means of low-precision decimals often hit a rounding tie, which summation order would then decide.
ROUNDING_EPSILON = 1e-9


def round_half_up(
    col_name: str, decimals: int, nudge: float = ROUNDING_EPSILON
) -> Column:
    """Compute ``round(value + nudge, decimals)`` for a named column, never returning negative zero.

    Spark's built-in rounding converts to decimal strings to detect ties, which is slow. Adding
    the ``nudge`` epsilon breaks the ties, so floating-point rounding gives the same result.
    """
    if not nudge:
        return F.round(col_name, decimals)
    return expr(f"rint(({col_name} + {nudge}D) * 1e{decimals}) / 1e{decimals} + 0D")


def log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the natural log of a ratio, or null if the ratio is undefined or not positive."""
    return log(try_divide(numerator, denominator))


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: whether the values differ. A computed variance can be above 0 when they don't."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation of two non-null columns; null if either is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def sum_or_zero(counts: Column | str) -> Column:
    """Aggregate: the sum, with 0 instead of null for empty input."""
    return coalesce(F.sum(counts), lit(0))


def fraction_where(condition: Column) -> Column:
    """Aggregate: the fraction of rows where ``condition`` is true."""
    return try_divide(count_if(condition), count("*"))
