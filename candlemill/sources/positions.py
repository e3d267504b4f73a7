"""Semi and anti joins on Parquet scans that shuffle only keys, not full rows.

The keys are joined first to build a bitmap of matching row positions in each file. The bitmap is
then broadcast to filter the full scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_list,
    expr,
    map_from_entries,
    struct,
)

from candlemill.operators.keys import matching, not_matching
from candlemill.sources.folders import count_files, largest_input_bytes

# Below this size, shuffling a table is faster than scanning it twice.
SMALL_TABLE_BYTES = 8 << 20
# Each block's bitmap is at most about 1 KB, so this bounds the broadcast size.
_MAX_BLOCKS = 1 << 17
_BLOCK_ROWS = 4096
_ROW_POSITION_EXPRS = (
    "xxhash64(_metadata.file_path) AS _file",
    f"_metadata.row_index DIV {_BLOCK_ROWS} AS _block",
    f"int(_metadata.row_index % {_BLOCK_ROWS} DIV 64) AS _word",
    "shiftleft(1L, int(_metadata.row_index % 64)) AS _bit",
)


def filter_scan_by_key(
    scan_df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], found: bool
) -> DataFrame:
    """Semi join a Parquet scan with ``keys_df`` if ``found`` is true, otherwise anti join.

    Falls back to a regular join if the table is small or the bitmap is too large to broadcast.
    """
    if (
        largest_input_bytes(scan_df) < SMALL_TABLE_BYTES
        or (n_files := count_files(scan_df)) > _MAX_BLOCKS
        or n_files + scan_df.count() // _BLOCK_ROWS > _MAX_BLOCKS
    ):
        return (matching if found else not_matching)(scan_df, keys_df, join_keys)
    indexed_df = scan_df.selectExpr("*", *_ROW_POSITION_EXPRS)
    bitmaps_df = (
        matching(indexed_df, keys_df, join_keys)
        .groupBy("_file", "_block", "_word")
        .agg(bit_or("_bit").alias("_bits"))
        .groupBy("_file", "_block")
        .agg(map_from_entries(collect_list(struct("_word", "_bits"))).alias("_words"))
    )
    is_match = expr("(coalesce(try_element_at(_words, _word), 0) & _bit) != 0")
    joined_df = indexed_df.join(broadcast(bitmaps_df), ["_file", "_block"], "left")
    return joined_df.filter(is_match == found).select(scan_df.columns)
