"""A support vector machine over naive Bayes features (NBSVM; Wang and Manning, 2012).

Binary features indicate which word and word-shape n-grams occur in a text. Each is scaled by its
log-count ratio between the classes. The hinge loss is then minimized by dual coordinate descent
(Hsieh et al., 2008).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col, exp, xxhash64

from cleanmart.llm import arrays
from cleanmart.llm.ngrams import hashed_ngrams
from cleanmart.llm.staging import broadcast_if_small, stage
from cleanmart.llm.tallies import count_features_by_class
from cleanmart.llm.texts import Texts, Words, select_id_and_text, with_text_columns

SHAPE_ORDER = 4

# Slope of the sigmoid that maps margins to scores. A text on the margin scores 0.95 or 0.05.
SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class Classifier:
    """Model parameters: a log-count ratio and weight per hashed feature, and an intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def _binary_features(texts: Texts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram feature indices of each text, and their per-text bounds."""
    ngrams = hashed_ngrams(texts, Words.of(texts), SHAPE_ORDER, bits)
    bounds = sum(ngram_bounds for _, ngram_bounds in ngrams)
    features = np.empty(bounds[-1], np.int32)
    write_offsets = bounds[:-1].copy()
    for ngram_features, ngram_bounds in ngrams:
        features[arrays.concat_ranges(write_offsets, np.diff(ngram_bounds))] = (
            ngram_features
        )
        write_offsets += np.diff(ngram_bounds)
    return arrays.distinct_per_run(features, bounds)


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    signs: Sequence[int],
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.01,
    max_epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Minimize ``(|w|^2 + b^2) / 2 + cost * sum(hinge loss)`` and return ``w`` and ``b``.

    Each example is an array of feature indices, and its vector is their L2-normalized ``ratios``.
    Each step solves exactly for one example's Lagrange multiplier. Stops early once no
    multiplier's projected gradient exceeds ``tolerance``.
    """
    weights, intercept = np.zeros(len(ratios)), 0.0
    multipliers = [0.0] * len(examples)
    norms = [float(np.linalg.norm(ratios[features])) for features in examples]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, sign, norm = examples[i], signs[i], norms[i]
            vector = ratios.take(features) / (norm or 1.0)
            gradient = sign * (weights.take(features) @ vector + intercept) - 1
            curvature = 2 if norm else 1
            new_multiplier = min(max(multipliers[i] - gradient / curvature, 0.0), cost)
            if step := sign * (new_multiplier - multipliers[i]):
                max_gradient = max(max_gradient, abs(gradient))
                multipliers[i] = new_multiplier
                weights[features] += step * vector
                intercept += step
        if max_gradient <= tolerance:
            break
    return weights, intercept


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    bits: int = 18,
    cost: float = 1.0,
) -> Classifier:
    """Train a classifier on ``labels`` (``doc_id`` and a 0/1 ``label``) using only text features.

    Log-count ratios are computed over all labelled documents. The SVM is fitted in a single task
    on at most ``max_examples`` of them, sampled by id hash. Each example uses its full text,
    represented by at most ``2 ** bits`` features.

    Label rows with nulls are ignored, and conflicting labels for an id resolve to 0. Duplicate
    rows count as one example. Without labels, the classifier scores every text 0.5.
    """
    spark = documents.sparkSession
    documents = select_id_and_text(documents)
    doc_labels = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    doc_labels = stage(
        doc_labels.agg(bool_and(col("label").cast("boolean")).alias("label"))
    )

    labelled = documents.join(broadcast_if_small(doc_labels), "doc_id")
    counts = count_features_by_class(
        labelled, lambda texts: [_binary_features(texts, bits)], 2**bits
    )
    # Smooth in proportion to class size so that unseen n-grams get a log ratio of zero.
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    negative, positive = counts / totals + 1 / totals.min()
    ratios = spark.sparkContext.broadcast(np.log(positive / negative))

    def extract_features(column: pa.Array) -> dict:
        return {
            "cells": arrays.to_list_array(*_binary_features(Texts.of(column), bits))
        }

    def fit(batches):
        examples, signs = [], []
        for batch in batches:
            features, bounds = arrays.from_list_array(batch["cells"])
            examples += np.split(features.to_numpy(), bounds[1:-1])
            signs += [1 if label else -1 for label in batch["label"].to_pylist()]
        weights, intercept = dual_coordinate_descent(
            examples, signs, ratios.value, cost
        )
        yield pa.record_batch(
            {"weights": [weights.tobytes()], "intercept": [intercept]}
        )

    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sample = documents.join(broadcast(sampled_labels), "doc_id")
    weights, intercept = (
        with_text_columns(sample, extract_features, "cells array<int>")
        .groupBy("doc_id", "label")
        .agg(F.min("cells").alias("cells"))
        .repartition(1)
        .sortWithinPartitions("doc_id")
        .mapInArrow(fit, "weights binary, intercept double")
        .first()
    ) or (bytes(8 * 2**bits), 0.0)
    return Classifier(ratios.value, np.frombuffer(weights), intercept)


def score_quality(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``margin``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    Existing columns with these names are replaced. Each row is scored independently on its full
    text, so duplicate rows get identical results and ids may be null. For null or empty text, the
    margin equals the intercept. Empty input yields an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (
            classifier.ratios * classifier.weights,
            classifier.ratios**2,
            classifier.intercept,
        )
    )

    def compute_margins(column: pa.Array) -> dict:
        coefficients, squared_ratios, intercept = broadcast_model.value
        features, bounds = _binary_features(
            Texts.of(column), len(coefficients).bit_length() - 1
        )
        dot_products = arrays.run_sums(coefficients[features], bounds, np.float64)
        norms = np.sqrt(arrays.run_sums(squared_ratios[features], bounds, np.float64))
        return {"margin": dot_products / np.where(norms > 0, norms, 1) + intercept}

    score = 1 / (1 + exp(-SCORE_SLOPE * col("margin")))
    return with_text_columns(documents, compute_margins, "margin double").withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )
