"""Tests for quality rule counts and thresholds on synthetic noise and prose."""

import random

import pytest

from candlemill.llm.quality_rules import Rule, apply_rules
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    get_executed_plan,
    random_text,
    uses_python_udf,
)


def test_counts_match_brute_force(spark):
    rng = random.Random(5)
    alphabet = [
        "a",
        "b",
        "A",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\v",
        "#",
        "<",
        "é",
        "😀",
        "\u00a0",
        "\x85",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 80))) for _ in range(200)]
    texts += [" ".join(rng.choices("abc", k=n)) for n in range(12) for _ in range(5)]
    texts += [None, None, "", "\n\n", "a a a a", "x\n\nx\n x\nx"]
    texts += ["ha " * 50_000, random_text(rng, 50_000)]
    actual = (
        apply_rules(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert preserves_clashing_columns(actual)
    count_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    counts = [tuple(row.quality.counts[name] for name in count_names) for row in actual]
    assert counts == [brute_force.counts(text) for text in texts]


def test_failed_rules_are_reported_by_name(spark):
    lines = [f"the word{n} follows word{n + 1}x and rests" for n in range(20)]
    expected = {
        "\n".join(lines): [],
        lines[0]: ["n_words"],
        None: ["n_words"],
        " ".join(f"a {n}" for n in range(40)): ["mean_word_length"],
        " ## ".join(lines[:9]).replace("rests ##", "#rests#"): ["symbols_per_word"],
        " ".join(f"word{n}" for n in range(60)): ["stop_word_ratio"],
        "the same thing " * 30: ["repeated_word_ratio"],
        "\n".join(f"{line}\nMenu\nHome" for line in lines)
        .replace("the", "to")
        .replace("and rests", "stop"): ["repeated_word_ratio", "duplicate_line_ratio"],
        "\n".join(f"- item{n} is number{n}" for n in range(20)): ["bullet_line_ratio"],
        "\n".join(f"item{n} is number{n}..." for n in range(20)): [
            "ellipsis_line_ratio"
        ],
    }
    actual = apply_rules(documents(spark, list(enumerate(expected)))).collect()
    assert {row.text: row.quality.failed for row in actual} == expected


def test_rule_bounds_are_inclusive(spark):
    docs = documents(spark, [(n, "word " * n) for n in range(1, 5)])
    passed_df = apply_rules(docs, [Rule("n_words", least=2, most=3)]).filter(
        "size(quality.failed) = 0"
    )
    assert sorted(row.doc_id for row in passed_df.collect()) == [2, 3]
    assert all(row.quality.failed == [] for row in apply_rules(docs, []).collect())


def test_rules_compile_to_single_projection_without_python_udf(spark, tmp_path):
    documents(spark, []).write.parquet(path := str(tmp_path / "docs"))
    result_df = apply_rules(spark.read.parquet(path))
    assert get_executed_plan(result_df).count("Project [") == 1
    assert "Exchange" not in get_executed_plan(result_df) and not uses_python_udf(
        result_df
    )
    assert result_df.collect() == []


def test_unknown_metric_raises_value_error(spark):
    with pytest.raises(ValueError, match="beauty"):
        apply_rules(documents(spark, []), [Rule("beauty", least=1)])
