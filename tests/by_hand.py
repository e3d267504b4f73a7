"""Helpers for building small DataFrames and checking results against hand-computed rows.

Dates are written as day offsets from Monday, 2024-01-01.
"""

from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.schemas import DATE, SILVER, TIMESTAMP_NTZ
from tests.made_up import at, day, make_df


def make_partial_df(
    spark: SparkSession, schema: StructType, columns: str, *rows: tuple
) -> DataFrame:
    """Build a DataFrame with ``schema``, populating only the named columns."""
    converters = {DATE: day, TIMESTAMP_NTZ: lambda day_offset: at(day(day_offset))}

    def convert_value(name, value):
        converter = converters.get(schema[name].dataType)
        return converter(value) if converter and value is not None else value

    records = [
        {name: convert_value(name, v) for name, v in zip(columns.split(), row)}
        for row in rows
    ]
    return make_df(spark, schema, records)


def make_silver_bars(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    """Build silver bars from tuples of ticker, day offset and the named columns."""
    return make_partial_df(spark, SILVER, f"ticker date {columns}", *rows)


def make_single_ticker_bars(spark: SparkSession, **columns: list) -> DataFrame:
    """Build silver bars for ticker A on consecutive days."""
    rows = [
        ("A", day_offset, *values)
        for day_offset, values in enumerate(zip(*columns.values()))
    ]
    return make_silver_bars(spark, " ".join(columns), *rows)


def assert_rows(result: DataFrame, *expected: tuple) -> None:
    """Assert that the result matches the expected rows, ignoring order."""

    def normalize_value(value):
        return (value - day(0)).days if isinstance(value, date) else value

    actual = [tuple(map(normalize_value, row)) for row in result.collect()]
    assert len(actual) == len(expected), actual
    for row in expected:
        assert pytest.approx(row) in actual, f"{row} is not in {actual}"
