"""Tests for raw files, text files, the landing zone and the shared scratch directory."""

from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlemill.errors import FolderConflictError, MissingColumnError
from candlemill.operators.feed import flatten
from candlemill.queries.dataset import Dataset
from candlemill.schemas import RAW_BARS
from candlemill.sources.folders import exists, require_disjoint_paths
from candlemill.sources.landing import read_landing, overwrite_ticker_partitions
from candlemill.sources.scratch import (
    repartition_by_input_size,
    materialize_with_cleanup,
    materialize,
    new_scratch_path,
)
from candlemill.sources.text_files import read_lines
from tests.comparing import assert_same_rows
from tests.made_up import make_arrow_table, make_bar, make_df

TIMESTAMPS = [
    datetime(2022, 10, 2, 2, 30, 0, 123457),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    None,
]
RAW_TABLE = make_arrow_table(
    RAW_BARS, [make_bar(" 007 ", timestamp) for timestamp in TIMESTAMPS]
)


def cast_columns(table=RAW_TABLE, **types):
    return table.cast(
        pa.schema([(f.name, types.get(f.name, f.type)) for f in RAW_TABLE.schema])
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_missing_column_raises_for_each_input_format(spark, tmp_path, file_format):
    errors_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-01-01' AS failed_at, 'made up' AS message"
    )
    errors_df.write.save(
        f"{tmp_path}/fetch_errors.{file_format}", file_format, header=True
    )
    with pytest.raises(MissingColumnError, match="symbol"):
        Dataset(spark, str(tmp_path)).table("fetch_errors")


def test_missing_column_raises_for_single_file(spark, tmp_path):
    pq.write_table(RAW_TABLE.drop_columns(["volume"]), tmp_path / "raw_bars.parquet")
    with pytest.raises(MissingColumnError, match="volume"):
        Dataset(spark, str(tmp_path)).table("raw_bars")


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_reads_feed_in_non_parquet_formats(
    spark, awkward_market, tmp_path, file_format
):
    feed_df = Dataset(spark, awkward_market).table("feed_bars")
    source_df = flatten(feed_df) if file_format == "csv" else feed_df
    writer = source_df.select(source_df.columns[::-1]).write.format(file_format)
    writer.save(
        f"{tmp_path}/feed_bars.{file_format}",
        header=True,
        ignoreLeadingWhiteSpace=False,
    )
    assert_same_rows(
        flatten(Dataset(spark, str(tmp_path)).table("feed_bars")), flatten(feed_df)
    )


def test_reference_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "sector_map.csv").write_text("Sector,Ticker\nOres,007\n")
    (tmp_path / "symbol_universe.csv").write_text("code\n007.AX\n")
    dataset = Dataset(spark, str(tmp_path))
    assert dataset.table("sector_map").first().asDict() == {
        "ticker": "007",
        "sector": "Ores",
    }
    with pytest.raises(MissingColumnError, match="symbol"):
        dataset.table("symbol_universe")


def test_lines_are_numbered_across_input_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    lines_by_file = {
        "a.csv": [f"line {n}" if n % 10 else "" for n in range(1, 150)],
        "b.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    rows = read_lines(spark, str(tmp_path)).collect()
    assert sorted((row.file_name[-5:], row.line_no, row.line_text) for row in rows) == [
        (name, line_no, line)
        for name in lines_by_file
        for line_no, line in enumerate(lines_by_file[name], start=1)
    ]


def test_landing_overwrites_only_incoming_ticker_partitions(spark, tmp_path):
    initial_rows = [
        make_bar(" A ", None, 1),
        make_bar("A", None, 2),
        make_bar("B", None, 3),
        make_bar(None, None, 4),
    ]
    overwrite_ticker_partitions(make_df(spark, RAW_BARS, initial_rows), str(tmp_path))
    ticker_b_files = list(tmp_path.glob("*=B/*"))
    overwrite_ticker_partitions(
        make_df(spark, RAW_BARS, [make_bar("A", None, 5)]), str(tmp_path)
    )
    assert sorted(
        row.close for row in read_landing(spark, str(tmp_path)).collect()
    ) == [3, 4, 5]
    assert ticker_b_files and list(tmp_path.glob("*=B/*")) == ticker_b_files


def test_overlapping_paths_are_rejected(spark, tmp_path):
    require_disjoint_paths(spark, f"{tmp_path}/raw", f"{tmp_path}/raw2")
    with pytest.raises(FolderConflictError):
        require_disjoint_paths(
            spark, f"{tmp_path}/bronze/raw", f"file:{tmp_path}/bronze/"
        )


def test_cleanup_removes_only_its_own_intermediate_results(spark):
    existing_df = materialize(spark.range(3))
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(
            materialize_with_cleanup(lambda: materialize(existing_df))
        )
        return intermediate_dfs[0]

    assert materialize_with_cleanup(compute).count() == existing_df.count() == 3
    assert not any(exists(spark, file) for file in intermediate_dfs[0].inputFiles())


@pytest.mark.parametrize(
    "n_rows, n_files", [(1000, range(1, 3)), (3_000_000, range(4, 8))]
)
def test_aggregate_output_file_count_scales_with_input_size(
    spark, configure, n_rows, n_files
):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    counts_df = spark.range(n_rows).selectExpr("id % 500 AS key").groupBy("key").count()
    materialized_df = materialize(repartition_by_input_size(counts_df, "key"))
    assert len(materialized_df.inputFiles()) in n_files
    assert sorted(materialized_df.collect()) == [
        (key, n_rows // 500) for key in range(500)
    ]


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs://cluster/shared/")
    paths = {new_scratch_path(session), new_scratch_path(session)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs://cluster/shared/candlemill-") for path in paths)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn", None))
