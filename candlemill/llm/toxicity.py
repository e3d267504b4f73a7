"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (ACL 2012). Each feature is an n-gram's sublinear
term frequency, ``log2(1 + count)``, times the log ratio of its frequency in toxic and clean texts.
L2 regularization therefore favours the n-grams that naive Bayes already finds discriminative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from candlemill.llm.frames import binary_labels, stage
from candlemill.llm.texts import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    rebatch_by_bytes,
    text_slices,
)
from candlemill.operators.summing import Batches, sum_over_partitions

_BUCKET_BITS = 20
_N_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_LENGTHS = (3, 4, 5)
_SLICE_BYTES = 1 << 17
_SPACE = ord(" ")
# ASCII punctuation and whitespace map to a space. The last entry covers all non-ASCII characters.
_IS_LETTER = np.array([chr(code).isalnum() for code in range(128)] + [True])


def _hash_ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash bucket at every position and the text offsets.

    Texts are lowercased and padded with spaces. An n-gram that would run past the end of its text
    gets the sentinel bucket ``_N_BUCKETS``.
    """
    texts = [f" {text} " for text in pc.utf8_lower(column.fill_null("")).to_pylist()]
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    codes = np.where(_IS_LETTER.take(codes, mode="clip"), codes, _SPACE).astype(
        np.uint64
    )
    hashes = codes * GOLDEN_RATIO_64
    for length in range(2, max(_NGRAM_LENGTHS) + 1):
        hashes[: 1 - length] += codes[length - 1 :]
        hashes *= GOLDEN_RATIO_64
        if length in _NGRAM_LENGTHS:
            buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
            for from_end in range(1, length):
                buckets[np.maximum(offsets[1:] - from_end, offsets[:-1])] = _N_BUCKETS
            yield buckets, offsets


def _extract_features(
    column: pa.Array, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row ids, buckets and log-scaled counts for the buckets in ``mask``, ordered by row."""
    keys, row_ids = [], None
    for buckets, offsets in _hash_ngrams(column):
        row_ids = offsets_to_segment_ids(offsets) if row_ids is None else row_ids
        positions = np.flatnonzero(mask[buckets])
        keys.append(row_ids[positions] << _BUCKET_BITS | buckets[positions])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys >> _BUCKET_BITS, keys & (_N_BUCKETS - 1), np.log2(1 + counts)


def _bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(_N_BUCKETS + 1, bool)
    mask[buckets] = True
    return mask


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hash buckets (``cells``) of the selected n-grams and their log-odds weights."""

    cells: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, into: str = "score") -> DataFrame:
        """Add or replace ``into`` with the probability of label 1, using only the full ``text``.

        A null or empty text has no n-grams, so its score depends only on the bias. Identical texts
        get identical scores.
        """

        def predict_proba(column: pa.Array) -> pa.Array:
            mask = _bucket_mask(self.cells)
            logits = np.full(len(column), self.bias)
            for rows in text_slices(column, _SLICE_BYTES):
                row_ids, buckets, values = _extract_features(column[rows], mask)
                np.add.at(
                    logits[rows],
                    row_ids,
                    values * self.weights[np.searchsorted(self.cells, buckets)],
                )
            return pa.array(_sigmoid(logits))

        return docs.withColumn(into, arrow_udf(predict_proba, "double")("text"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    n_features: int = 1024,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Fit a model to ``labels (doc_id, label)`` on the full texts of ``docs (doc_id, text)``.

    Training uses at most ``max_examples`` labelled documents, sampled by the hash of their id. All
    their n-grams are counted on the executors. The ``n_features`` most discriminative ones feed a
    logistic regression, which collects at most one value per example and feature to the driver.

    Labels that are not 0 or 1, conflict with each other or have no document are ignored, as are
    other columns. Duplicate texts count once per label. Without labels every text scores 0.5.
    """
    sample = binary_labels(labels).orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = stage(labelled.select("text", "label").distinct())

    def count_ngrams(batches: Batches) -> np.ndarray:
        counts = np.zeros(2 * _N_BUCKETS)
        full_mask = _bucket_mask(np.arange(_N_BUCKETS))
        for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
            row_ids, buckets, values = _extract_features(batch["text"], full_mask)
            np.add.at(counts, buckets << 1 | batch["label"].to_numpy()[row_ids], values)
        return counts

    # Round so that the totals do not depend on floating-point summation order.
    totals = sum_over_partitions(examples, count_ngrams, _N_BUCKETS, 2).round(6)
    ratios, lower_bounds = log_count_ratios(*totals.T)
    top_buckets = np.argsort(-lower_bounds, kind="stable")[:n_features]
    selected_buckets = np.sort(top_buckets[lower_bounds[top_buckets] > 0])

    def encode_features(batches: Batches) -> Batches:
        mask = _bucket_mask(selected_buckets)
        for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
            row_ids, buckets, values = _extract_features(batch["text"], mask)
            offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
            arrays = np.searchsorted(selected_buckets, buckets).astype(
                np.int32
            ), values.astype(np.float32)
            columns = [
                batch["label"],
                *(pa.ListArray.from_arrays(offsets, array) for array in arrays),
            ]
            yield pa.record_batch(columns, ["label", "features", "values"])

    encoded = examples.mapInArrow(
        encode_features, "label int, features array<int>, values array<float>"
    )
    # Sorting makes the fit deterministic, and the limit holds even if many texts share an id.
    encoded = encoded.orderBy(xxhash64(*encoded.columns)).limit(max_examples)
    return ToxicityModel(
        selected_buckets,
        *_fit_logistic_regression(encoded.toArrow(), ratios[selected_buckets], penalty),
    )


def log_count_ratios(
    clean: np.ndarray, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's naive Bayes log-count ratio and its magnitude minus 3 standard errors.

    Every bucket is smoothed with two pseudocounts, split between the classes in proportion to
    their totals, so that an unseen n-gram has a ratio of zero.
    """
    prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    ratios = np.log(toxic / prior + 2) - np.log(clean / (1 - prior) + 2)
    std_error = np.sqrt(1 / (toxic + 2 * prior) + 1 / (clean + 2 * (1 - prior)))
    return ratios, np.abs(ratios) - 3 * std_error


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    examples: pa.Table, ratios: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit on features scaled by ``ratios``; return the weights times ``ratios``, and the bias."""
    labels = examples["label"].to_numpy()
    row_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(examples["features"]).to_numpy())
    )
    feature_ids, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("features", "values")
    )
    values = values * ratios[feature_ids]
    # A small penalty on the bias keeps it finite when all labels are the same.
    penalties = np.append(np.full(len(ratios), penalty), 0.01)

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            np.bincount(row_ids, values * params[feature_ids], len(labels)) + params[-1]
        )
        errors = _sigmoid(logits) - labels
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalties @ params**2 / 2
        grad = np.append(
            np.bincount(feature_ids, values * errors[row_ids], len(ratios)),
            errors.sum(),
        )
        return loss, grad + penalties * params

    params = _minimize_lbfgs(loss_and_grad, np.zeros(len(penalties)))
    return params[:-1] * ratios, float(params[-1])


def _minimize_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex loss with L-BFGS, stopping when the loss no longer improves."""
    loss, grad = loss_and_grad(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        for param_delta, grad_delta in history[-1:]:
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        while (trial := loss_and_grad(params + step))[0] > loss + 1e-4 * grad @ step:
            step = step / 2
        if loss - trial[0] <= 1e-9 * loss:
            return params + step
        history = [*history[-9:], (step, trial[1] - grad)]
        params, (loss, grad) = params + step, trial
