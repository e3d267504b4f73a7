"""Fault injection helpers for testing interrupted writes."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

INJECTED_ERROR_MESSAGE = "stopped on purpose"


def inject_failure(bars: DataFrame, ticker: str = "B") -> DataFrame:
    """Return ``bars`` with a close column that raises an error when evaluated for ``ticker``."""
    failure_expr = when(col("ticker") == ticker, raise_error(INJECTED_ERROR_MESSAGE))
    return bars.repartition(4, "ticker").withColumn(
        "close", failure_expr.otherwise(col("close"))
    )


def expect_injected_failure():
    """Return a context manager that asserts the injected error is raised."""
    return pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE)
