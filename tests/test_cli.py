"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from candlemill import cli
from candlemill.queries.dataset import DEFAULT_RUN_DATE, RUN_DATE_SETTING
from candlemill.queries.index import QUERIES


@pytest.fixture
def run(spark, small_market, tmp_path, monkeypatch, configure):
    configure({RUN_DATE_SETTING: DEFAULT_RUN_DATE})
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command, *args: cli.main(
        [*command.format(small_market, tmp_path).split(), *args]
    )


def test_daily_load_creates_source_view_for_gold(spark, run, caplog):
    assert (
        run(
            "daily --data {0} --root {1} --run-date 2024-12-31 --view today --preview ZEVQOR"
        )
        == 0
    )
    assert "silver preview of ZEVQOR" in caplog.text
    assert run("gold --data {0} --target {1}/gold --view today") == 0
    new_session = spark.newSession()
    assert (
        0
        < new_session.table("gold_daily_facts").count()
        <= new_session.table("today").count()
    )


@pytest.mark.parametrize(
    "line",
    [
        "strict-bronze --raw {0}/raw_bars.parquet --bronze {1}/out --set-aside {1}/aside",
        "gated-bronze --updates {0}/bar_updates.parquet --bronze {1}/out --set-aside {1}/aside",
        "land-text --files {1}/day.csv --target {1}/out --set-aside {1}/aside",
        "stream current --data {0} --target {1}/out --checkpoint {1}/progress",
    ],
)
def test_ingestion_and_streaming_jobs_write_rows(run, tmp_path, line):
    (tmp_path / "day.csv").write_text("A.AX,2024-12-02,1,2,1,2,100\n")
    assert run(line) == 0
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/**/*.parquet")
        )
        > 0
    )


def test_query_uses_given_run_date(run, tmp_path):
    assert (
        run("query quality_report --data {0} --output {1}/report --run-date 2099-01-01")
        == 0
    )
    report = pq.read_table(tmp_path / "report").to_pandas().set_index("check_name")
    assert report.passed["no_future_dates"]


def test_missing_input_logs_error_and_exits_nonzero(run, caplog):
    assert run("silver --bronze {1}/missing --silver {1}/silver") == 1
    assert "missing or half-written" in caplog.text


def test_every_query_is_listed_with_a_description(run, capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and "None" not in descriptions.values()
