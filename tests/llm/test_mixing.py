"""Tests for Poisson resampling and the global shuffle."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from candlemill.llm.mixing import (
    resample_corpus,
    poisson_count,
    repetition_rates,
    source_sizes,
    temperature_weights,
)
from tests.llm.corpus import (
    preserves_clashing_columns,
    uses_python_udf,
    table,
    with_clashing_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"
DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def make_skewed_documents(spark, partitions=4):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source"
    )
    df = spark.range(20_000, numPartitions=partitions)
    return df.selectExpr(
        "id AS doc_id", source_expr, "repeat('x', IF(id < 16000, 1, 4)) AS text"
    )


def poisson_quantile(mean, uniform):
    count, cdf = 0, math.exp(-mean)
    while cdf <= uniform:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_count_matches_inverse_cdf_for_small_and_large_means(spark):
    cases = [
        (m, u)
        for m in (1e-6, 0.3, 1.0, 7.5, 2000.0)
        for u in (1e-9, 0.2, 0.5, 0.9, 0.9999995)
    ]
    df = table(spark, [*cases, (0.0, 0.99)], "mean double, uniform double")
    actual = df.withColumn("n", poisson_count(col("mean"), col("uniform"))).collect()
    assert [row.n for row in actual] == [
        poisson_quantile(row.mean, row.uniform) for row in actual
    ]


def test_budget_is_allocated_by_source_weight(spark):
    docs = make_skewed_documents(spark)
    weights = [
        ("web", 1.0),
        ("books", 2.0),
        ("books", 4.0),
        (None, 3.0),
        ("absent", 9.0),
    ]
    rates = repetition_rates(
        source_sizes(docs), table(spark, weights, WEIGHTS_SCHEMA), budget=100_000
    )
    assert dict(rates.collect()) == pytest.approx(
        {"web": 0.625, "books": 5.0, None: 7.5}
    )
    expected = {"web": 10_000, "books": 60_000, None: 30_000}
    assert dict(source_sizes(resample_corpus(docs, rates)).collect()) == pytest.approx(
        expected, rel=0.04
    )


def test_order_is_shuffled_and_depends_only_on_seed(spark, configure):
    sizes = source_sizes(make_skewed_documents(spark))
    rates = repetition_rates(sizes, temperature_weights(sizes))
    assert not uses_python_udf(resample_corpus(make_skewed_documents(spark), rates))
    baseline = resample_corpus(make_skewed_documents(spark), rates).collect()
    assert [row.shuffle_key for row in baseline] == sorted(
        row.shuffle_key for row in baseline
    )
    assert len({(row.doc_id, row["copy"]) for row in baseline}) == len(baseline)
    head_counts, tail_counts = (
        Counter(row.source for row in rows)
        for rows in (baseline[:4000], baseline[-4000:])
    )
    assert head_counts == pytest.approx(tail_counts, rel=0.2)
    configure({"spark.sql.shuffle.partitions": "13"})
    assert (
        resample_corpus(make_skewed_documents(spark, partitions=7), rates).collect()
        == baseline
    )
    assert (
        resample_corpus(make_skewed_documents(spark), rates, seed=1).collect()
        != baseline
    )


def test_edge_case_rows_are_resampled_at_their_source_rate(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "a", ""), (2, "a", "x" * 10**6)]
    rows += [(3, "blank", ""), (4, "unwanted", "text"), (5, "unlisted", "text")]
    docs = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA)).withColumn(
        "copy", lit("old")
    )
    weights = table(
        spark,
        [("a", 1.0), ("a", None), ("blank", 1.0), ("unwanted", 0.0)],
        WEIGHTS_SCHEMA,
    )
    resampled = resample_corpus(
        docs, repetition_rates(source_sizes(docs), weights, budget=9e6)
    ).collect()
    assert preserves_clashing_columns(resampled)
    assert Counter(row.doc_id for row in resampled if row["copy"] == 0) == {
        1: 2,
        None: 1,
        2: 1,
    }


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], DOCUMENTS_SCHEMA)
    sizes = source_sizes(docs)
    assert (
        resample_corpus(
            docs, repetition_rates(sizes, temperature_weights(sizes))
        ).collect()
        == []
    )
