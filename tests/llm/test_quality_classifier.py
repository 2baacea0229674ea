"""Test the co-trained quality classifier on unlabelled and held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm import jobs
from tallycast.llm.quality_classifier import (
    Calibration,
    CoTrainingConfig,
    select_pseudo_labels,
    score_quality,
)
from tests.compare import rows_of
from tests.llm.corpus import documents, prose, table, words

LABELS_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}


def test_co_training_generalizes_to_unlabelled_topic(spark):
    # The synthetic spam shares one source, but only the "pills" topic is labelled.
    def make_doc(n: int, topic: str, source: str) -> tuple:
        return n, prose(n).replace(" ", f" {topic} ", 30), "en", source

    docs = [make_doc(n, "music", "web") for n in range(400)]
    docs += [
        make_doc(n, "pills" if n < 500 else "poker", "farm") for n in range(400, 600)
    ]
    docs += [
        make_doc(600, "poker", "elsewhere"),
        docs[0],
        (None, None, None, None),
        (601, ""),
    ]
    docs += [(602, " ".join(words(1, 100_000)))]
    label_rows = [*((n, 1) for n in range(100)), *((n, 0) for n in range(400, 500))]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*label_rows, (0, 1), (1, 0), (2, None), (None, 0), (9_999, 0)],
    )
    docs_df = documents(spark, docs, "label", "content", "score")

    rows = score_quality(docs_df, labels_df, CoTrainingConfig(rounds=1)).collect()
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    co_trained = {row.doc_id: row for row in rows}
    assert all(co_trained[n].kept == (n < 400) for n in range(600))
    baseline = (
        score_quality(docs_df, labels_df, CoTrainingConfig(rounds=0))
        .where("doc_id = 600")
        .first()
    )
    assert co_trained[600].content_score < 0.1 and baseline.content_score > 0.3


def test_selects_only_confident_non_conflicting_pseudo_labels(spark):
    log_odds = [(1, 5.0, 0.0), (2, 0.0, -5.0), (3, 5.0, -5.0), (4, 1.0, 1.0)]
    scores_df = spark.createDataFrame(
        log_odds, "doc int, content double, metadata double"
    )
    pseudo_labels_df = select_pseudo_labels(scores_df, 0.5, CoTrainingConfig())
    assert rows_of(pseudo_labels_df) == [(1, 1.0, "metadata"), (2, 0.0, "content")]


def test_calibration_recovers_logistic_coefficients(spark):
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(1 - 2 * scores))
    held_out_df = spark.createDataFrame(
        pa.table({"raw": scores, "label": labels.astype(float)})
    )
    calibration = Calibration.fit(held_out_df, ["raw"])
    assert (*calibration.weights, calibration.intercept) == pytest.approx(
        (2, -1), abs=0.1
    )


def test_scores_fall_back_to_prior_without_both_classes(spark):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    empty_labels_df = table(spark, LABELS_SCHEMA, [])
    assert (
        rows_of(score_quality(docs_df, empty_labels_df), "score", "kept")
        == [(0.5, True)] * 2
    )
    assert score_quality(
        documents(spark, []), table(spark, LABELS_SCHEMA, [(1, 1)])
    ).isEmpty()


def test_held_out_accuracy_on_shared_corpus(spark, corpus_dir):
    data_dir = corpus_dir.replace("sf0.001", "sf0.01")
    docs_df, labels_df = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(docs_df, labels_df.where("doc_id % 3 > 0"))
    held_out_pdf = scored_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).toPandas()
    keep_rate = held_out_pdf.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.97 and keep_rate[0] < 0.2
    for view in ("content_score", "metadata_score"):
        means = held_out_pdf.groupby("quality")[view].mean()
        assert means[1] - means[0] > 0.3, view
