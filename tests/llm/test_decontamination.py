"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import random

import pytest

from candlemill.llm.decontamination import decontaminate, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    preserves_clashing_columns,
    random_text,
    table,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def make_edge_case_tables():
    rng = random.Random(6)
    items = [(n, random_text(rng, rng.randint(9, 30))) for n in range(12)]
    items += [
        (20, "Short ITEM"),
        (21, "lone"),
        (22, "?!"),
        (23, None),
        (24, "ha " * 12),
        (25, ""),
    ]
    items += [
        items[2],
        (100, items[2][1]),
        (3, "another text for three"),
        (None, "no id here"),
    ]
    texts = [random_text(rng, 40_000) + " " + items[1][1]]
    for _ in range(80):
        item_words = rng.choice(items[:12])[1].split()
        excerpt = item_words[rng.randint(0, 5) :][: rng.randint(8, 25)]
        separator = rng.choice([" ", ", ", "\n", "_"])
        texts.append(
            " ".join([*words(rng, 9), separator.join(excerpt).title(), *words(rng, 3)])
        )
    texts += [None, "", "...", "ha " * 500, "ha " * 9]
    texts += ["short", "item", "short-item lone", "No id here"]
    rows = list(enumerate(texts))
    return rows + rows[3:6] + [(4, "same id, lone text"), (None, items[2][1])], items


@pytest.mark.parametrize(
    "settings", [{}, {"shard_bytes": 700, "block_bytes": 800}, {"window": 3}]
)
def test_contamination_matches_brute_force(spark, settings):
    rows, items = make_edge_case_tables()
    actual = find_contamination(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA), **settings
    )
    expected = brute_force.contamination(rows, items, settings.get("window", 10))
    assert any(n_matched for _, _, n_matched, _ in expected)
    assert to_sorted_tuples(
        actual.drop("text_hash", "spans").collect()
    ) == to_sorted_tuples(expected)


def test_removes_exactly_the_contaminated_words_from_each_document_in_shard(spark):
    rows, items = make_edge_case_tables()
    cleaned_docs = decontaminate(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).select("doc_id", "text")
    before = brute_force.contamination(rows, items, 10)
    after = brute_force.contamination(cleaned_docs.collect(), items, 10)
    expected = [
        (doc_id, n_words - n_matched, 0)
        for doc_id, n_words, n_matched, _ in before
        if n_words > n_matched
    ]
    assert to_sorted_tuples(row[:3] for row in after if row[1]) == to_sorted_tuples(
        expected
    )


def test_removes_overlapping_and_adjacent_matches_as_one_span(spark):
    items = table(spark, [(1, "one two three four"), (2, "fünf")], ITEMS_SCHEMA)
    rows = [
        (1, "Él: One, two three FOUR; fünf! End"),
        (2, "one two"),
        (3, "fünf\n"),
        (4, None),
    ]
    cleaned_rows = decontaminate(documents(spark, rows), items, window=3).collect()
    assert preserves_clashing_columns(cleaned_rows)
    assert sorted(row[:2] for row in cleaned_rows) == [
        (1, "Él: ! End"),
        (2, "one two"),
        (4, None),
    ]


def test_empty_inputs_have_no_contamination(spark):
    docs = documents(spark, [(1, "two words")])
    items = table(spark, [(1, "two")], ITEMS_SCHEMA)
    assert decontaminate(docs.limit(0), items).collect() == []
    actual = find_contamination(docs, items.limit(0)).drop("text_hash")
    assert [tuple(row) for row in actual.collect()] == [(1, 2, 0, [], [])]
