"""Row numbers and lag/lead values for groups that are too large for a single task.

A window processes each group in one task. That works for a ticker's daily bars, but not for a
month's tickers or a bar's updates, which grow with the data. This module range-partitions rows into
evenly sized slices, applies the window per slice, and combines the results using a small table of
slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from candlemill.sources.scratch import materialize


def range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition by ``group_cols`` and ``order_cols``, adding the partition ID as ``slice``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    return materialize(partitioned_df.withColumn("slice", spark_partition_id()))


def with_row_positions(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``.

    If ``value`` is given, also add its lag and lead as ``previous_value`` and ``next_value``. The
    input must come from :func:`range_partition` and may be filtered. ``group_cols`` must be
    non-null, and ``order_cols`` must uniquely identify a row within its group.
    """
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {
        "position": row_number().over(slice_window)
        + coalesce("edge.rows_before", lit(0)),
        "group_size": coalesce("edge.group_size", count("*").over(full_window)),
    }
    if value is not None:
        new_cols["previous_value"] = coalesce(
            lag("item").over(slice_window), "edge.before"
        )["value"]
        new_cols["next_value"] = coalesce(
            lead("item").over(slice_window), "edge.after"
        )["value"]
    items = partitioned_df.withColumn(
        "item", struct(*order_cols, lit(value).alias("value"))
    )
    # Safe to broadcast: a boundary splits at most one group, giving at most two rows per slice.
    boundaries = broadcast(_get_slice_boundaries(items, group_cols))
    return (
        items.join(boundaries, [*group_cols, "slice"], "left")
        .withColumns(new_cols)
        .drop("item", "edge")
    )


def _get_slice_boundaries(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row offset, group size and adjacent items per slice of each multi-slice group."""
    slice_stats = items.groupBy(*group_cols, "slice").agg(
        count("*").alias("size"),
        F.min("item").alias("first"),
        F.max("item").alias("last"),
    )
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary = struct(
        (F.sum("size").over(group_window) - col("size")).alias("rows_before"),
        F.sum("size").over(full_window).alias("group_size"),
        lag("last").over(group_window).alias("before"),
        lead("first").over(group_window).alias("after"),
    )
    split_groups = slice_stats.withColumn("edge", boundary).filter(
        col("edge.group_size") > col("size")
    )
    return split_groups.select(*group_cols, "slice", "edge")


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``position`` and ``group_size`` within groups of any size."""
    return with_row_positions(
        range_partition(df, group_cols, order_cols), group_cols, order_cols
    ).drop("slice")
