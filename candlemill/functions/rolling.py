"""Rolling means, standard deviations and covariances per ticker.

Spark re-aggregates a sliding frame for every row, so the cost per bar is linear in frame length.
This module slides only a short block and builds longer frames by combining lagged block aggregates
(Chan, Golub and LeVeque, 1983). Unlike differencing cumulative sums, this prevents an outlier
price from affecting frames that do not contain it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt

_SERIES_WINDOW_SQL = "PARTITION BY ticker ORDER BY date"
# More blocks would make the generated code too long for the JVM to compile.
_MAX_BLOCKS = 10
# A standard deviation this small relative to the values is just rounding error in the block means.
_RESOLUTION = 1e-14


def _block_sizes(length: int) -> list[int]:
    """Split a frame into blocks, equally sized if a small block size divides its length."""
    if length <= 10:
        return [length]
    min_size = max(5, math.ceil(length / _MAX_BLOCKS))
    size = next(
        (size for size in range(min_size, 2 * min_size) if length % size == 0), min_size
    )
    return [min(size, length - offset) for offset in range(0, length, size)]


def _weighted_sum_sql(counts: list[str], values: list[str]) -> str:
    return (
        "("
        + " + ".join(f"{count} * {value}" for count, value in zip(counts, values))
        + ")"
    )


class RollingStats:
    """Builds rolling statistics of named columns, which :meth:`add` then computes together.

    Each covers the current bar and up to ``length - 1`` preceding bars, ignoring nulls::

        rolling = RollingStats()
        averaged = rolling.add(bars, {"sma_20": rolling.mean("close", 20)})
    """

    def __init__(self) -> None:
        self._summaries: dict[str, str] = {}
        self._earlier: dict[str, str] = {}

    def mean(self, x: str, length: int) -> Column:
        """Return the rolling mean, or null if the frame has no values."""
        counts = self._per_block(length, "count", x)
        means = self._per_block(length, "avg", x)
        return F.expr(
            f"try_divide({_weighted_sum_sql(counts, means)}, {' + '.join(counts)})"
        )

    def deviation(self, x: str, length: int) -> Column:
        """Return the rolling sample standard deviation, or null with fewer than two values."""
        sum_squares = self._pooled(self._per_block(length, "var_pop", x), x, x, length)
        tolerance = f"{length * _RESOLUTION**2} * {self._latest(x)} * {self._latest(x)}"
        return sqrt(
            self._per_degree_of_freedom(
                f"greatest({sum_squares} - {tolerance}, 0)", x, length
            )
        )

    def covariance(self, x: str, y: str, length: int) -> Column:
        """Return the rolling sample covariance. Both columns must be null on the same rows."""
        sum_products = self._pooled(
            self._per_block(length, "covar_pop", x, y), x, y, length
        )
        return self._per_degree_of_freedom(sum_products, x, length)

    def add(self, bars: DataFrame, statistics: dict[str, Column]) -> DataFrame:
        """Add columns to ``bars`` from statistics built by this instance."""
        for helper_exprs in (self._summaries, self._earlier):
            bars = bars.selectExpr(
                "*", *(f"{expr} AS {name}" for name, expr in helper_exprs.items())
            )
        return bars.withColumns(statistics).drop(*self._summaries, *self._earlier)

    def _per_block(self, length: int, aggregate: str, *input_cols: str) -> list[str]:
        """Register an aggregate column per block (0 if it has no values) and return the names."""
        names, offset = [], 0
        for size in _block_sizes(length):
            name = block_col = "_".join(["", aggregate, *input_cols, str(size)])
            expr = f"{aggregate}({', '.join(input_cols)}) OVER ({_SERIES_WINDOW_SQL} ROWS {size - 1} PRECEDING)"
            self._summaries[block_col] = f"coalesce({expr}, 0D)"
            if offset:
                name = f"{block_col}_{offset}"
                self._earlier[name] = (
                    f"lag({block_col}, {offset}, 0D) OVER ({_SERIES_WINDOW_SQL})"
                )
            names.append(name)
            offset += size
        return names

    def _latest(self, x: str) -> str:
        """Register a column that forward-fills ``x`` and return its name."""
        expr = f"last({x}, true) OVER ({_SERIES_WINDOW_SQL} ROWS UNBOUNDED PRECEDING)"
        self._summaries[f"_latest_{x}"] = f"coalesce({expr}, 0D)"
        return f"_latest_{x}"

    def _pooled(self, block_covariances: list[str], x: str, y: str, length: int) -> str:
        """Build SQL for the sum of products of deviations, within and between blocks.

        Means are shifted by a value inside the frame to avoid catastrophic cancellation.
        """
        counts = self._per_block(length, "count", x)
        dx, dy = (
            [
                f"({mean} - {self._latest(name)})"
                for mean in self._per_block(length, "avg", name)
            ]
            for name in (x, y)
        )
        products = [
            f"({cov} + {a} * {b})" for cov, a, b in zip(block_covariances, dx, dy)
        ]
        correction = (
            f"{_weighted_sum_sql(counts, dx)} * {_weighted_sum_sql(counts, dy)}"
        )
        return f"{_weighted_sum_sql(counts, products)} - try_divide({correction}, {' + '.join(counts)})"

    def _per_degree_of_freedom(self, total: str, x: str, length: int) -> Column:
        count = " + ".join(self._per_block(length, "count", x))
        return F.expr(f"try_divide({total}, greatest({count} - 1, 0))")
