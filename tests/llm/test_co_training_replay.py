"""Tests co-training against a dense NumPy reference implementation with independent solvers."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tallycast.llm.quality_classifier import (
    VIEWS,
    CoTrainingConfig,
    extract_features,
    score_quality,
)
from tests.llm.corpus import documents, table

# The batch size limit is never reached, so every confident prediction becomes a pseudo-label.
SETTINGS = CoTrainingConfig(
    rounds=1, confidence=0.8, regularization=0.05, max_iterations=60
)
WORDS = "river stone music field prize offer click bonus".split()


def page(number: int) -> tuple:
    """Generate a page. Good pages favour the first words and sources, but the classes overlap."""
    rng = random.Random(number)
    direction = 1 if number % 3 else -1
    text = " ".join(rng.choices(WORDS, [6, 5, 4, 4, 3, 2, 2, 1][::direction], k=12))
    return number, text, "en", rng.choices("abc", [12, 3, 1][::direction])[0]


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def add_intercept(features):
    return np.column_stack((features, np.ones(len(features))))


def fit_predict_elastic_net(features, labels):
    """Fit on the labelled rows by proximal gradient descent and return log-odds for all rows."""
    is_labelled = ~np.isnan(labels)
    features = features[:, np.ptp(features[is_labelled], axis=0) > 0]
    design_matrix = add_intercept(
        (features - features[is_labelled].mean(0))
        / features[is_labelled].std(0, ddof=1)
    )
    step_size = 0.5
    weights = np.zeros(design_matrix.shape[1])
    penalty = np.append(
        np.full(len(weights) - 1, step_size * SETTINGS.regularization / 2), 0
    )
    for _ in range(3_000):
        residuals = sigmoid(design_matrix[is_labelled] @ weights) - labels[is_labelled]
        weights -= (
            step_size * residuals @ design_matrix[is_labelled] / is_labelled.sum()
        )
        weights = (
            np.sign(weights) * np.maximum(np.abs(weights) - penalty, 0) / (1 + penalty)
        )
    return design_matrix @ weights


def calibrate_scores(scores, labels):
    """Platt-scale one or more scores, regularized towards their mean, using damped Newton steps."""
    is_labelled = ~np.isnan(labels)
    design_matrix = add_intercept(np.column_stack(scores))
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    targets = np.where(
        labels[is_labelled], (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    weights = prior = np.append(np.full(len(scores), 1 / len(scores)), 0)
    for _ in range(200):
        probs = sigmoid(design_matrix[is_labelled] @ weights)
        gradient = (probs - targets) @ design_matrix[is_labelled] + weights - prior
        hessian = (design_matrix[is_labelled].T * probs * (1 - probs)) @ design_matrix[
            is_labelled
        ] + np.eye(len(prior))
        weights = weights - 0.2 * np.linalg.solve(hessian, gradient)
    return design_matrix @ weights


def test_scores_match_dense_reference_implementation(spark):
    pages = list(map(page, range(300)))
    n_labelled = 120
    docs_df = documents(spark, pages)
    rows = (
        extract_features(docs_df)
        .withColumn("fold", F.hash("doc_id"))
        .orderBy("doc_id")
        .collect()
    )
    views = [np.array([row[name].toArray() for row in rows]) for name in VIEWS]
    feature_indices = dict(
        zip(WORDS, map(HashingTF(numFeatures=views[0].shape[1]).indexOf, WORDS))
    )
    for (_, text, *_), vector in zip(pages, views[0]):
        counts = collections.Counter(
            feature_indices[word] for word in re.findall(r"\w+", text)
        )
        dense_counts = np.bincount(list(counts), list(counts.values()), len(vector))
        assert np.allclose(vector, dense_counts / np.linalg.norm(dense_counts))

    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(n_labelled)]
    labels = np.array([dict(label_rows).get(row.doc_id, np.nan) for row in rows])
    is_held_out = np.array([row.fold % 4 == 0 for row in rows])
    train_labels, held_out_labels = (
        np.where(mask, labels, np.nan) for mask in (~is_held_out, is_held_out)
    )
    initial_probs = [
        sigmoid(
            calibrate_scores(
                [fit_predict_elastic_net(view, train_labels)], held_out_labels
            )
        )
        for view in views
    ]
    co_trained_logits = []
    for view, student_probs, teacher_probs in zip(
        views, initial_probs, initial_probs[::-1]
    ):
        augmented_labels = train_labels.copy()
        for label in (0, 1):
            is_confident = np.abs(teacher_probs - label) <= 1 - SETTINGS.confidence
            is_conflicting = np.abs(student_probs - label) >= SETTINGS.confidence
            augmented_labels[np.isnan(labels) & is_confident & ~is_conflicting] = label
        co_trained_logits.append(
            calibrate_scores(
                [fit_predict_elastic_net(view, augmented_labels)], held_out_labels
            )
        )
    expected = sigmoid(
        np.array(
            [*co_trained_logits, calibrate_scores(co_trained_logits, held_out_labels)]
        )
    )
    assert np.abs(expected[:2] - initial_probs).max() > 0.05

    labels_df = table(spark, {"doc_id": pa.int64(), "quality": pa.int32()}, label_rows)
    scored_df = score_quality(docs_df, labels_df, SETTINGS).orderBy("doc_id")
    actual = np.array(
        scored_df.select("content_score", "metadata_score", "score").collect()
    )
    assert actual.T == pytest.approx(expected, abs=0.005)
