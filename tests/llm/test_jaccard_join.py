"""Tests for the Jaccard join and near-duplicate removal against an all-pairs comparison."""

import random

import pytest

from candlemill.llm import jaccard_join as join_module
from candlemill.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    similarity_components,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    preserves_clashing_columns,
    random_text,
    words,
)


def apply_random_edits(rng, base_words, n_edits):
    edited = list(base_words)
    for _ in range(n_edits):
        i = rng.randrange(len(edited))
        edited[i : i + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def make_edge_case_rows():
    """Build a near-duplicate cluster, an edit chain, exact duplicates, boilerplate and edge cases."""
    rng = random.Random(4)
    cluster_words, chain_words, boilerplate, long_doc = (
        words(rng, n) for n in (90, 120, 25, 30_000)
    )
    texts = [
        " ".join(apply_random_edits(rng, cluster_words, rng.randint(0, 3)))
        for _ in range(90)
    ]
    for _ in range(25):
        texts.append(" ".join(chain_words := apply_random_edits(rng, chain_words, 1)))
    texts += [" ".join(boilerplate + words(rng, rng.randint(0, 8))) for _ in range(40)]
    texts += [random_text(rng, 30)] * 30 + [
        random_text(rng, rng.randint(1, 60)) for _ in range(40)
    ]
    texts += [" ".join(long_doc), " ".join(apply_random_edits(rng, long_doc, 40))]
    texts += [None, None, "", " \n", "one", "ONE"]
    texts += ["one two", "one\ttwo\n", "Été", "éTé", "a a a a a a"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return (
        rows
        + rows[:9]
        + [(rows[20][0], "another text, same id"), (None, " ".join(cluster_words))]
    )


@pytest.mark.parametrize(
    "n_words, threshold, tile_tokens", [(3, 0.9, 1 << 19), (5, 0.8, 3000)]
)
def test_join_matches_brute_force(spark, n_words, threshold, tile_tokens):
    rows = make_edge_case_rows()
    actual = jaccard_join(documents(spark, rows), n_words, threshold, tile_tokens).drop(
        "text_hash"
    )
    expected = brute_force.jaccard(rows, n_words, threshold)
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h i j"),
        (3, "b c d e f g h i"),
    ]
    actual = jaccard_join(documents(spark, rows), n_words=1, threshold=0.9).drop(
        "text_hash"
    )
    assert sorted(map(tuple, actual.collect())) == [
        (1, 9, 1, 1),
        (2, 10, 1, 1),
        (3, 8, 3, 0),
    ]


@pytest.mark.parametrize("tile_tokens", [1 << 19, 2000])
def test_keeps_first_document_per_component(spark, tile_tokens):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs, tile_tokens=tile_tokens)
    reference = brute_force.jaccard(rows, 5, 0.8)
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(rows, reference)
        if doc_id == component_id
    }
    assert deduplicated.columns == docs.columns
    assert preserves_clashing_columns(deduplicated := deduplicated.collect())
    assert to_sorted_tuples(row[:2] for row in deduplicated) == to_sorted_tuples(
        expected
    )


def test_connects_star_shaped_cluster_in_linear_work(spark, monkeypatch):
    rng, assignment_counts = random.Random(1), []
    original = words(rng, 100)
    rows = [(1000, " ".join(original))]
    for n in range(1000):
        # Each variant has Jaccard similarity 95/101 to the original, but 92/104 to most other variants.
        i = 2 + n % 96
        rows.append((n, " ".join([*original[:i], f"new{n}", *original[i + 1 :]])))

    def count_and_compare(
        shingle_sets, tile_assignments, texts, compare=join_module._ShingleSets.compare
    ):
        assignment_counts.append(tile_assignments.count())
        return compare(shingle_sets, tile_assignments, texts)

    monkeypatch.setattr(join_module._ShingleSets, "compare", count_and_compare)
    components = similarity_components(
        documents(spark, rows), 3, 0.9, tile_tokens=256 * 40
    )
    assert components.groupBy("n_shingles", "component_id").count().collect() == [
        (98, 0, 1001)
    ]
    assert sum(assignment_counts) < 3 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 1.1}, {"n_words": 0}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, []), **settings)
