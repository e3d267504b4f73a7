"""Tests for the physical plan properties that determine performance at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_dt_interval,
    rand,
    sequence,
    when,
)
from candlemill.operators.feed import to_raw
from candlemill.operators.feed_text import parse_lines
from candlemill.operators.indicators import to_silver
from candlemill.queries import audits, screens
from candlemill.queries.dataset import Dataset
from candlemill.queries.index import QUERIES
from candlemill.schemas import BARS, RAW_BARS
from candlemill.sources.landing import overwrite_ticker_partitions
from candlemill.sources.tables import KeyedTable
from tests.made_up import make_bar, day, make_df, make_price_series

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def data(spark, small_market):
    return Dataset(spark, small_market)


def explain_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue().split("== Initial Plan ==")[0]


def test_quality_report_scans_once_and_prunes_unchecked_columns(spark, small_market):
    (read_schema,) = re.findall(
        r"ReadSchema: .*",
        explain_plan(audits.quality_report(spark, small_market), "formatted"),
    )
    assert "open" not in read_schema and "sector" not in read_schema


def test_deduplication_partially_aggregates_before_shuffling_by_ticker_and_date(data):
    post_shuffle, pre_shuffle = explain_plan(data.bronze()).split(
        "Exchange hashpartitioning"
    )
    assert re.match(r"\(ticker#\d+, date#\d+", pre_shuffle)
    assert "partial_max" in pre_shuffle and "Window" not in post_shuffle


def test_all_indicators_share_one_shuffle_and_one_sort(data):
    plan = explain_plan(to_silver(data.normalized()))
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


def test_indicator_codegen_stays_below_jit_method_size_limit(spark, data, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    silver = to_silver(data.bronze())
    # A filter's generated code inlines its own copy of every expression it depends on.
    filtered = silver.filter("volatility_30d IS NOT NULL AND bb_width > 0")
    query_dfs = (
        QUERIES[name](spark, data.folder)
        for name in ("rolling_beta", "indicator_screener")
    )
    for df in (silver, filtered, *query_dfs):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_unused_indicators_and_columns_are_pruned(spark, small_market):
    plan = explain_plan(screens.sma_crossovers(spark, small_market), "formatted")
    assert "var_pop" not in plan
    assert (
        "ReadSchema: struct<date:timestamp_ntz,close:double,volume:bigint,ticker:string>"
        in plan
    )


def test_parse_lines_splits_each_line_once_even_when_filtered(data):
    accepted = parse_lines(data.table("feed_lines")).filter("reject_reason IS NULL")
    assert explain_plan(accepted).count("split(") == 1


def test_download_date_range_is_pushed_down_to_scan(data):
    plan = explain_plan(to_raw(data.download()), "formatted")
    assert (
        "GreaterThanOrEqual(date,2022-01-01T00:00), LessThan(date,2024-12-31T00:00)"
        in plan
    )


def test_read_after_upsert_needs_no_shuffle_join_or_union(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(spark, str(tmp_path), BARS)
    table.replace(make_price_series(spark, A=range(1, 90)))
    table.upsert(make_price_series(spark, A=[5], B=[6]))
    assert not re.search("Exchange|Join|Union", explain_plan(table.read()))


def test_top_movers_applies_partial_limit_before_shuffle(spark, small_market):
    assert "10, Partial" in explain_plan(QUERIES["top_movers"](spark, small_market))


@pytest.mark.parametrize(
    "name",
    [
        "bollinger_squeezes",
        "calendar_gaps",
        "crossover_rule_returns",
        "indicators_custom_periods",
        "max_drawdown",
        "period_bars",
        "price_swings",
        "return_outliers",
        "rsi_episodes",
        "stale_price_runs",
        "trailing_returns",
        "value_at_risk",
        "year_high_low",
    ],
)
def test_series_queries_shuffle_once_after_deduplication_and_stay_in_the_jvm(
    spark, data, name
):
    plan = explain_plan(QUERIES[name](spark, data.folder))
    assert plan.count("- Exchange ") == 2
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def make_skewed_df(df, column):
    """Return a 16-partition DataFrame in which one hot key in `column` accounts for most rows."""
    n_copies = when(col(column).startswith("ZEVQOR"), 200).otherwise(1)
    replicated = df.withColumn("copy", explode(sequence(lit(1), n_copies)))
    jittered_timestamp = col("date") + make_dt_interval(secs=rand(0) * 3600)
    return replicated.withColumn("date", jittered_timestamp).repartition(16)


def test_skewed_symbol_triggers_skew_join_when_broadcast_is_disabled(data, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    raw = to_raw(data.download(make_skewed_df(data.table("feed_bars"), "symbol")))
    raw.toArrow()
    assert "skew=true" in explain_plan(raw)


def test_skewed_ticker_partition_is_written_by_multiple_tasks(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    bars = make_df(
        spark,
        RAW_BARS,
        [make_bar("ZEVQOR", None, n) for n in range(100)] + [make_bar("A", None)],
    )
    overwrite_ticker_partitions(make_skewed_df(bars, "ticker"), str(tmp_path))
    assert len(list(tmp_path.glob("*=ZEVQOR/*.parquet"))) > 4
