"""Text quality classifier using a linear SVM with naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams", 2012. Each text is represented as a set of
n-grams scaled by their log-count ratio between the two classes, and a linear model with hinge loss
is trained by dual coordinate descent (Hsieh et al., 2008). Both word and word-shape n-grams are
used, since symbols, capitalisation and repetition indicate low quality better than vocabulary does.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    chunks,
    combine_hashes,
    flatten_bytes,
    hash_strings,
    segment_sums,
    ngram_hashes,
    offsets_to_parent_indices,
    run_start_mask,
    split_words,
)
from routeloom.llm.frames import select_id_and_text
from routeloom.scale.workspace import release_materialized, materialize

FEATURE_BITS = 22
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3, 8)

# Minimum document frequency: n-grams found in fewer training texts get zero weight.
MIN_TEXTS = 3

MAX_EPOCHS = 30
TOLERANCE = 0.1
CALIBRATION_FOLDS = 3


def _byte_to_shape(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_SHAPE_TABLE = np.array([_byte_to_shape(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose log odds of label 1 are ``bias`` plus the summed n-gram ``weights``."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        cost: float = 0.01,
        max_rows: int = 20_000,
        max_bytes: int = 64 << 20,
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

        Documents are sampled by id hash, up to ``max_rows`` documents and ``max_bytes`` of n-gram
        features. Null ids and other label values are ignored, and an id with both labels is treated
        as 0. If either class has no examples, the model predicts a constant score.
        """
        examples, is_good = _sample_training_data(docs, labels, max_rows, max_bytes)
        margins = np.zeros(len(examples))
        # Calibrate on out-of-fold margins, so no margin comes from a model trained on that example.
        folds = np.argsort(np.argsort(is_good, kind="stable")) % CALIBRATION_FOLDS
        for fold in range(CALIBRATION_FOLDS):
            train_mask = folds != fold
            train_examples = list(itertools.compress(examples, train_mask))
            weights, bias = fit_linear_svm(train_examples, is_good[train_mask], cost)
            for row in np.flatnonzero(~train_mask):
                margins[row] = weights.take(examples[row]).sum() + bias
        slope, intercept = _fit_platt_scaling(margins, is_good)
        weights, bias = fit_linear_svm(examples, is_good, cost)
        return cls((slope * weights).astype(np.float32), slope * bias + intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 given the text, for each row.

        A null or empty text has no n-grams, so its score depends only on the bias. Long texts are
        not truncated, and identical texts get identical scores. Every row is scored regardless of
        its ``doc_id``, and empty input gives empty output. Other columns are ignored.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        score_fn = functools.partial(_score_batches, weights, self.bias)
        return select_id_and_text(docs).mapInArrow(
            score_fn, "doc_id bigint, score double"
        )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed feature indices of each text, with per-text offsets."""
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.spellings)).take(words.codes)
    shape_hashes = _hash_word_shapes(words.spellings).take(
        words.codes
    ) + _repeated_bigram_mask(word_hashes, words.bounds)
    keys = []
    for symbols, ngram_sizes in (
        (word_hashes, WORD_NGRAMS),
        (~shape_hashes, SHAPE_NGRAMS),
    ):
        for ngram_size in ngram_sizes:
            hashes, offsets = ngram_hashes(symbols, words.bounds, ngram_size)
            features = hashes.view(np.int64) & (2**FEATURE_BITS - 1)
            keys.append(offsets_to_parent_indices(offsets) << FEATURE_BITS | features)
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_start_mask(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (keys & (2**FEATURE_BITS - 1)).astype(np.int32), offsets


def log_count_ratios(examples: Sequence[np.ndarray], is_good: np.ndarray) -> np.ndarray:
    counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for features, label in zip(examples, is_good.astype(int)):
        counts[label, features] += 1
    frequent_features = np.flatnonzero(counts.sum(axis=0) >= MIN_TEXTS)
    smoothed = counts[:, frequent_features] + 1.0
    negative_probs, positive_probs = smoothed / np.maximum(
        smoothed.sum(axis=1, keepdims=True), 1
    )
    ratios = np.zeros(2**FEATURE_BITS)
    ratios[frequent_features] = np.log(positive_probs / negative_probs)
    return ratios


def fit_linear_svm(
    examples: Sequence[np.ndarray], is_good: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Minimise ``|w|^2 / 2 + cost * sum(hinge losses)`` by dual coordinate descent.

    The log-count ratios are folded into the returned weights, so a margin is simply the sum of an
    example's feature weights plus the bias.
    """
    weights, bias = np.zeros(2**FEATURE_BITS), 0.0
    if is_good.all() or not is_good.any():
        return weights, bias
    squared_ratios = log_count_ratios(examples, is_good) ** 2
    signs = np.where(is_good, 1.0, -1.0).tolist()
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(examples)):
            features = examples[row]
            sign = signs[row]
            dual = duals[row]
            gradient = sign * (weights.take(features).sum() + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            max_violation = max(max_violation, abs(gradient))
            scale = squared_ratios.take(features)
            duals[row] = min(max(dual - gradient / (scale.sum() + 1), 0.0), cost)
            step = (duals[row] - dual) * sign
            weights[features] += step * scale
            bias += step
        if max_violation < TOLERANCE:
            break
    return weights, float(bias)


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a non-decreasing linear map from margins to log odds (Platt, 1999)."""
    num_positive = is_good.sum()
    num_negative = (~is_good).sum()
    targets = np.where(
        is_good, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior_coeffs = coeffs = np.array(
        [0.0, np.log((num_positive + 1) / (num_negative + 1))]
    )
    # The sigmoid's derivative is at most 1/4, so an update cannot overshoot.
    update_matrix = np.linalg.pinv(inputs.T @ inputs / 4) @ inputs.T
    for _ in range(500):
        coeffs = coeffs + update_matrix @ (targets - _sigmoid(inputs @ coeffs))
    slope, intercept = coeffs if coeffs[0] > 0 else prior_coeffs
    return float(slope), float(intercept)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    examples = materialize(
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "is_good")
        .agg(F.max("text").alias("text"))
        .mapInArrow(_featurise, "doc_id bigint, is_good boolean, features binary")
    )
    # The unpartitioned window is safe because it sees at most ``max_rows`` rows.
    sizes = examples.select("doc_id", F.length("features").alias("bytes"))
    cumulative_sizes = sizes.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(*sort_keys))
    )
    within_budget = F.broadcast(cumulative_sizes.where(F.col("bytes") <= max_bytes))
    table = examples.join(within_budget, "doc_id", "left_semi").toArrow()
    release_materialized(examples)
    id_order = np.argsort(table["doc_id"].to_numpy())
    features = [
        np.frombuffer(table["features"][row].as_buffer(), np.int32) for row in id_order
    ]
    return features, table["is_good"].to_numpy()[id_order].astype(bool)


def _hash_word_shapes(spellings: pa.Array) -> np.ndarray:
    """Hash each word's shape, collapsing runs of capitals, other letters or digits to one byte."""
    data, offsets = flatten_bytes(spellings)
    shapes = _SHAPE_TABLE.take(data)
    keep_mask = np.append(run_start_mask(shapes), True)
    keep_mask[offsets] = True
    encoded_shapes = to_binary_array(
        shapes[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]
    ).dictionary_encode()
    return hash_strings(encoded_shapes.dictionary).take(
        encoded_shapes.indices.to_numpy()
    )


def _repeated_bigram_mask(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each word that ends a bigram occurring more than once in the same text."""
    doc_indices = offsets_to_parent_indices(offsets)
    previous_hashes = np.where(run_start_mask(doc_indices), 0, np.roll(word_hashes, 1))
    bigram_keys = combine_hashes(
        combine_hashes(previous_hashes, word_hashes), doc_indices.view(np.uint64)
    )
    order = np.argsort(bigram_keys)
    is_run_start = run_start_mask(bigram_keys[order])
    is_repeated = np.empty(len(word_hashes), bool)
    is_repeated[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_repeated


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "text"):
        features = to_binary_array(*extract_ngram_features(chunk["text"]))
        yield chunk.drop_columns("text").append_column("features", features)


def _score_batches(
    weights: Broadcast, bias: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "text"):
        features, offsets = extract_ngram_features(chunk["text"])
        log_odds = segment_sums(weights.value.take(features), offsets) + bias
        yield pa.record_batch({"doc_id": chunk["doc_id"], "score": _sigmoid(log_odds)})
