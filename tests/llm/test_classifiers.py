"""Held-out accuracy tests for the quality and toxicity classifiers. All texts are synthetic."""

import random

import numpy as np
import pytest

from candlemill.llm.quality_classifier import (
    FourierFeatures,
    fit_quality,
    fit_isotonic_curve,
)
from candlemill.llm.toxicity import fit_toxicity, log_count_ratios
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    random_text,
    table,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"
parametrize_classifiers = pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])


def junk_or_prose(chance, label):
    tokens = words(chance, chance.randint(30, 200))
    low_quality_texts = [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(tokens[:3] * 30),
    ]
    return " ".join(tokens) if label else chance.choice(low_quality_texts)


def insult_or_prose(chance, label):
    tokens = words(chance, chance.randint(10, 300))
    for _ in range(3 * label):
        tokens.insert(
            chance.randint(0, len(tokens)),
            chance.choice(["Gribble", "zogwit,", "dafthead"]),
        )
    return " ".join(tokens)


@pytest.mark.parametrize(
    "fit, write", [(fit_quality, junk_or_prose), (fit_toxicity, insult_or_prose)]
)
def test_classifies_held_out_documents_accurately(spark, fit, write):
    rng = random.Random(8)
    labels = [(n, int(rng.random() < 0.3)) for n in range(700)]
    docs = documents(spark, [(n, write(rng, label)) for n, label in labels])
    model = fit(docs, table(spark, labels[:500], LABELS_SCHEMA))
    scores = dict(model.score(docs).select("doc_id", "score").collect())
    assert np.mean([(scores[n] >= 0.3) == label for n, label in labels[500:]]) >= 0.98
    assert np.mean([(scores[n] - label) ** 2 for n, label in labels[500:]]) <= 0.02

    refit_model = fit(
        docs.repartition(7), table(spark, labels[:500], LABELS_SCHEMA, partitions=2)
    )
    assert dict(
        refit_model.score(docs).select("doc_id", "score").collect()
    ) == pytest.approx(scores, abs=1e-6)


def test_detects_toxicity_at_end_of_long_document(spark):
    rng = random.Random(9)
    labels = [(n, n % 2) for n in range(400)]
    docs = documents(spark, [(n, insult_or_prose(rng, label)) for n, label in labels])
    model = fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA), max_examples=300)
    long_text = random_text(rng, 300_000)
    eval_docs = documents(
        spark, [(0, long_text), (1, long_text + " GRIBBLE zogwit dafthead")]
    )
    scores = dict(model.score(eval_docs).select("doc_id", "score").collect())
    assert scores[0] < 0.3 < scores[1]


@parametrize_classifiers
def test_scores_edge_case_rows(spark, fit):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "no id"),
        (4, " \n"),
        (5, "x" * 300_000),
    ]
    labels = [
        (1, 1),
        (2, 0),
        (2, 0),
        (3, 1),
        (3, 0),
        (None, 1),
        (4, None),
        (5, 7),
        (99, 1),
    ]
    docs = documents(spark, rows).selectExpr("*", "'old' AS score")
    scored_rows = fit(docs, table(spark, labels, LABELS_SCHEMA)).score(docs).collect()
    assert len(scored_rows) == len(rows) and preserves_clashing_columns(scored_rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[1] == pytest.approx(scores[2])


@parametrize_classifiers
@pytest.mark.parametrize("label, expected", [(None, 0.5), (0, 0), (1, 1)])
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, fit, label, expected):
    docs = documents(spark, [(n, f"text {n}") for n in range(20)])
    model = fit(docs, table(spark, [(n, label) for n in range(20)], LABELS_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [expected] * 20, abs=0.01
    )


@parametrize_classifiers
def test_empty_input_returns_no_scores(spark, fit):
    docs = documents(spark, [])
    assert fit(docs, table(spark, [(1, 1)], LABELS_SCHEMA)).score(docs).collect() == []


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 2), atol=0.03
    )


def test_isotonic_calibration_pools_adjacent_violators():
    curve = fit_isotonic_curve(
        np.arange(5.0), np.array([2, 1, 0, 3, 2]), np.array([0, 1, 0, 1, 2])
    )
    np.testing.assert_allclose(curve, [[0, 2.5, 4], [0, 0.5, 1]])


def test_log_count_ratios_match_class_sign_and_require_evidence():
    ratios, confidence = log_count_ratios(
        np.array([0, 500, 500, 0, 1]), np.array([500, 0, 500, 0, 1])
    )
    assert np.sign(ratios).tolist() == [1, -1, 0, 0, 0]
    assert (confidence > 0).tolist() == [True, True, False, False, False]
