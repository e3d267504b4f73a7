"""Tests for batch job output, reporting and rerun behaviour."""

import logging
import re
from dataclasses import replace
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from candlemill.operators.feed import to_raw
from candlemill.plans.gold import GoldLayer
from candlemill.queries.dataset import Dataset
from candlemill.schemas import BAR_UPDATES, BARS, RAW_BARS, SECTOR_MAP, TRADING_DAYS
from candlemill.sources.folders import write_folder
from candlemill.sources.tables import bronze_table, silver_table
from tests.made_up import at, day, update


@pytest.fixture
def data(spark, awkward_market):
    return Dataset(spark, awkward_market)


@pytest.fixture
def bronze(spark, tmp_path):
    return bronze_table(spark, str(tmp_path / "bronze"))


@pytest.fixture
def silver(spark, tmp_path):
    return silver_table(spark, str(tmp_path / "silver"))


def test_to_raw_includes_start_date_and_excludes_run_date(data):
    download = replace(
        data.download(), start=date(2024, 3, 4), run_date=date(2024, 3, 6)
    )
    dates = {row.date for row in to_raw(download).collect()}
    assert dates == {datetime(2024, 3, 4), datetime(2024, 3, 5)}
