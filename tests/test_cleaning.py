"""Tests for type casting, price repair, deduplication and lineage."""

from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import unix_seconds

from candlemill.operators.cleaning import (
    VERSION_PRECEDENCE,
    select_deduplicated_bars,
    clean,
    deduplicate,
    with_lineage,
)
from candlemill.queries.dataset import Dataset
from candlemill.schemas import BARS, RAW_BARS
from tests.comparing import assert_same_rows
from tests.made_up import (
    make_arrow_table,
    at,
    make_bar,
    day,
    make_df,
    make_price_series,
)


def test_trims_spaces_but_preserves_tabs_and_case(spark):
    rows = [
        make_bar(ticker, at(day(0), 16), sector=" Ores ")
        for ticker in (" a ", "A\t", "  ", None)
    ]
    cleaned = clean(make_df(spark, RAW_BARS, rows)).collect()
    assert [row.ticker for row in cleaned] == ["a", "A\t", None, None]
    assert {(row.date, row.sector) for row in cleaned} == {(day(0), "Ores")}


def test_casts_numeric_columns_to_schema_types(spark):
    raw_df = spark.createDataFrame(
        [("2024-01-01", 1, 2, 1, "1.5", 7.0, "A", "Ores")], RAW_BARS.names
    )
    assert clean(raw_df).select(BARS.names).dtypes == make_df(spark, BARS, []).dtypes


def test_repair_widens_range_to_include_close_without_imputing_nulls(spark):
    expected = {
        (10.4, 9.0, 10.5): (10.5, 9.0),
        (11.0, 10.6, 10.5): (11.0, 10.5),
        (None, None, 10.5): (None, None),
        (4.0, 6.0, None): (4.0, 6.0),
    }
    rows = [
        make_bar("A", None, close, high=high, low=low, open=99.0)
        for high, low, close in expected
    ]
    cleaned = clean(make_df(spark, RAW_BARS, rows)).collect()
    assert [(row.high, row.low) for row in cleaned] == list(expected.values())
    assert {row.open for row in cleaned} == {99.0}


prices = st.sampled_from([None, -1.0, 1.0, 2.0])
conflicting_bars = st.fixed_dictionaries(
    {
        "ticker": st.sampled_from([None, "A"]),
        "date": st.sampled_from([None, day(0)]),
        **dict.fromkeys(["open", "high", "low", "close"], prices),
        "volume": st.sampled_from([None, -1, 5]),
        "sector": st.sampled_from([None, "Z", "é"]),
    }
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(conflicting_bars, min_size=10, max_size=60))
def test_deduplication_keeps_highest_precedence_row(spark, rows):
    def precedence_key(row):
        return [(row[name] is not None, row[name] or 0) for name in VERSION_PRECEDENCE]

    expected = {
        (row["ticker"], row["date"]): row for row in sorted(rows, key=precedence_key)
    }
    deduped_df = deduplicate(make_df(spark, BARS, rows).repartition(3))
    assert_same_rows(deduped_df, make_arrow_table(BARS, list(expected.values())))


def test_cleaning_and_deduplication_are_idempotent(spark, awkward_market):
    deduped_df = select_deduplicated_bars(
        Dataset(spark, awkward_market).table("raw_bars")
    )
    assert_same_rows(select_deduplicated_bars(deduped_df), deduped_df)


@pytest.mark.parametrize(
    "columns", [[], ["volume"], ["close"], ["high"], ["close", "sector"]]
)
def test_column_pruning_does_not_affect_deduplication(spark, awkward_market, columns):
    raw_df = Dataset(spark, awkward_market).table("raw_bars")
    assert_same_rows(
        select_deduplicated_bars(raw_df, columns),
        select_deduplicated_bars(raw_df).select("ticker", "date", *columns),
    )


def test_lineage_uses_given_ingestion_time(spark):
    ingested_at = datetime(2024, 12, 31, 18, tzinfo=timezone.utc)
    result_df = with_lineage(make_price_series(spark, A=[1, 2]), ingested_at)
    lineage = (
        result_df.select(unix_seconds("_ingested_at"), "_source").distinct().collect()
    )
    assert lineage == [(ingested_at.timestamp(), "bronze_ingest_v1")]
