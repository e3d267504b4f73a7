"""Tests for keyed tables: full loads, upserts and failure recovery."""

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from candlemill.errors import FolderConflictError, IncompleteFolderError
from candlemill.schemas import BARS
from candlemill.sources import folders
from candlemill.sources.tables import KeyedTable
from tests.comparing import assert_same_rows
from tests.failing import (
    INJECTED_ERROR_MESSAGE,
    inject_failure,
    expect_injected_failure,
)
from tests.made_up import make_bar, day, make_df, make_price_series

LAYOUTS = {
    "by_ticker": {"by_ticker": True},
    "by_month": {},
    "in_buckets": {"ticker_buckets": 3},
}


@pytest.fixture(params=LAYOUTS)
def table(request, spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), BARS, **LAYOUTS[request.param])


def read_parquet_directly(table):
    return table.spark.read.schema(BARS).parquet(table.path)


def closes(df):
    rows = df.collect()
    assert len(rows) == len({(row.ticker, row.date) for row in rows})
    return {(row.ticker, row.date): row.close for row in rows}


@pytest.mark.parametrize(
    "tickers", [["007", "360"], ["A/B", "C=D", "E\t", "a", "A", "50%", None]]
)
def test_round_trip_preserves_tickers(spark, table, tickers):
    bars = make_df(spark, BARS, [make_bar(ticker, day(0)) for ticker in tickers])
    table.replace(bars)
    assert_same_rows(table.read(), bars)


def test_full_load_overwrites_all_existing_rows(spark, table, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.replace(make_price_series(spark, A=[1], B=[2]))
    table.upsert(make_price_series(spark, C=[3]))
    table.replace(make_price_series(spark, A=[4]))
    assert closes(table.read()) == {("A", day(0)): 4}


def test_upsert_updates_and_inserts_are_visible_to_all_readers(spark, table):
    table.replace(
        make_df(spark, BARS, [make_bar("A", day(0), 1), make_bar(None, None, 2)])
    )
    mismatched_layout_table = KeyedTable(
        spark, table.path, BARS, by_ticker=not table.by_ticker
    )
    mismatched_layout_table.upsert(
        make_df(spark, BARS, [make_bar(None, None, None), make_bar("A", None, 3)])
    )
    expected = {("A", day(0)): 1, (None, None): None, ("A", None): 3}
    assert closes(table.read()) == closes(read_parquet_directly(table)) == expected
    assert (
        len(duckdb.read_parquet(f"{table.path}/**/*.parquet", hive_partitioning=True))
        == 3
    )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table):
    table.replace(make_df(spark, BARS, [make_bar("A", day(0)), make_bar("B", day(40))]))
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(spark, BARS, [make_bar("A", day(1))]))
    table.upsert(make_price_series(spark))
    assert len(files_before & set(table.read().inputFiles())) == 1
    assert table.read().count() == 3


def test_read_raises_after_failed_full_load(spark, table):
    with expect_injected_failure():
        table.replace(inject_failure(make_price_series(spark, A=[1], B=[2], C=[3])))
    with pytest.raises(IncompleteFolderError):
        table.read()


def test_read_raises_after_overwrite_fails_before_writing(spark, table, monkeypatch):
    def fail_write(*_):
        raise RuntimeError(INJECTED_ERROR_MESSAGE)

    table.replace(make_price_series(spark, A=[1]))
    monkeypatch.setattr(DataFrameWriter, "parquet", fail_write)
    with expect_injected_failure():
        table.replace(make_price_series(spark, A=[2]))
    with pytest.raises(IncompleteFolderError):
        table.read()


def test_failed_upsert_leaves_table_unchanged(spark, table):
    initial_df = make_price_series(spark, A=[1], B=[2])
    updates_df = make_price_series(spark, A=[7], B=[8], C=[9])
    table.replace(initial_df)
    with expect_injected_failure():
        table.upsert(inject_failure(updates_df))
    assert_same_rows(table.read(), initial_df)
    table.upsert(updates_df)
    assert_same_rows(table.read(), updates_df)


def test_failure_during_partition_rewrite_loses_no_data(
    spark, table, tmp_path, monkeypatch
):
    def delete_old_files_and_fail(*_):
        for file in tmp_path.glob("table/ticker*/**/*.parquet"):
            file.unlink()
        raise RuntimeError(INJECTED_ERROR_MESSAGE)

    table.replace(make_price_series(spark, A=[1, 2]))
    with monkeypatch.context() as patch, expect_injected_failure():
        patch.setattr(folders, "write_partitions", delete_old_files_and_fail)
        table.upsert(make_price_series(spark, A=[7]))
    assert not table.is_blank()
    assert closes(table.read()) == {("A", day(0)): 7, ("A", day(1)): 2}
    table.upsert(make_df(spark, BARS, [make_bar("B", day(40), 3)]))
    assert sorted(closes(read_parquet_directly(table)).values()) == [2, 3, 7]


def test_unpartitioned_table_is_readable_but_rejects_upsert(spark, table):
    folders.write_folder(make_price_series(spark, A=[1]), table.path)
    assert closes(table.read_days_of(make_price_series(spark, B=[2]))) == {
        ("A", day(0)): 1
    }
    with pytest.raises(FolderConflictError, match="export"):
        table.upsert(make_price_series(spark, A=[2]))


def test_replace_where_deletes_matching_rows_missing_from_source(spark, table):
    table.replace(make_price_series(spark, A=[1, 2, 3], B=[4, 5]))
    table.replace_where(
        col("date") == lit(day(1)), make_price_series(spark, A=[7, 8, 9])
    )
    expected = {("A", day(0)): 1, ("A", day(1)): 8, ("A", day(2)): 3, ("B", day(0)): 4}
    assert closes(table.read()) == expected


def test_replace_where_can_empty_entire_partitions(spark, table):
    table.replace(
        make_df(spark, BARS, [make_bar("A", day(0), 1), make_bar("B/C 5%", day(40), 2)])
    )
    table.replace_where(col("date") > lit(day(20)), make_price_series(spark))
    assert (
        closes(table.read())
        == closes(read_parquet_directly(table))
        == {("A", day(0)): 1}
    )


def test_repeated_upserts_do_not_accumulate_directories(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), BARS).create_if_absent()
    expected, dir_counts = {}, set()
    for i in range(6):
        table.upsert(make_df(spark, BARS, [make_bar("A", day(i % 4), i)]))
        expected["A", day(i % 4)] = i
        dir_counts.add(sum(path.is_dir() for path in tmp_path.rglob("*")))
    assert closes(table.read()) == expected
    assert len(dir_counts) == 1


@pytest.mark.parametrize("n_days", [0, 1, 3, 5000])
def test_read_days_of_returns_rows_with_matching_dates(spark, tmp_path, n_days):
    dates = [None, *map(day, range(6000))]
    table = KeyedTable(spark, str(tmp_path / "table"), BARS)
    table.replace(make_df(spark, BARS, [make_bar("A", bar_date) for bar_date in dates]))
    lookup_df = make_df(
        spark, BARS, [make_bar("B", bar_date) for bar_date in dates[:n_days] * 2]
    )
    assert closes(table.read_days_of(lookup_df)).keys() == {
        ("A", bar_date) for bar_date in dates[:n_days]
    }
