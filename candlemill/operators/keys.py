"""Deduplicate and filter rows by key. All key comparisons are null-safe."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, equal_null, struct

Precedence = Sequence[str | Column]
# With a few small columns, this many rows produce a broadcast of roughly 100 MB.
_MAX_BROADCAST_ROWS = 2_000_000


def deduplicate_by_max(
    rows: DataFrame, key: Sequence[str], precedence: Precedence
) -> DataFrame:
    """Keep the row with the maximum ``precedence`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result is independent of input order. Partial
    aggregation drops duplicates before the shuffle, so a skewed key shuffles only one row per
    input partition.
    """
    return _deduplicate(F.max, rows, key, precedence)


def deduplicate_by_min(
    rows: DataFrame, key: Sequence[str], precedence: Precedence
) -> DataFrame:
    """Like :func:`deduplicate_by_max`, but keep the row with the minimum values."""
    return _deduplicate(F.min, rows, key, precedence)


def _deduplicate(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    precedence: Precedence,
) -> DataFrame:
    used_cols = {*key, *(name for name in precedence if isinstance(name, str))}
    other_cols = [name for name in rows.columns if name not in used_cols]
    deduped_df = rows.groupBy(*key).agg(
        agg_func(struct(*precedence, *other_cols)).alias("chosen")
    )
    return deduped_df.select(*key, "chosen.*").select(rows.columns)


def matching(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``others`` (left semi join)."""
    return _filter_by_key(rows, others, key, "left_semi")


def not_matching(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``others`` (left anti join)."""
    return _filter_by_key(rows, others, key, "left_anti")


def _filter_by_key(
    rows: DataFrame, others: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    other_keys = others.select([col(name).alias(f"other_{name}") for name in key])
    return rows.join(
        other_keys, [equal_null(name, f"other_{name}") for name in key], how
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if within the limit. Assumes a few small columns."""
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
