"""A quality classifier co-trained on two views of a document (Blum and Mitchell, 1998).

The content view uses token features. The metadata view uses only language, source, size and page
layout. In each round, both views score all unlabelled documents, and each passes a sample of its
high-confidence predictions to the other as pseudo-labels. Held-out labels are used to calibrate
each view and then to fit the weights that combine them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.generators import let
from tallycast.llm.rows import document_key, text_or_empty
from tallycast.operators.concurrency import run_concurrently, union_all
from tallycast.sources.scratch import stored

VIEWS = ("content", "metadata")

_TOKEN_PATTERN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
# Keep the hash space small enough that each feature occurs in many labelled documents.
_CONTENT_FEATURES = 1 << 12
_METADATA_FEATURES = 1 << 12
# Standardisation puts rare features on the same scale as common ones; L1 zeroes out the noisy ones.
_L1_RATIO = 0.5
_HOLDOUT_MODULUS = 4
_EXAMPLES_PER_TASK = 5_000


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Each view trains on at most ``max_labelled + rounds * batch_size`` documents.

    ``max_labelled`` caps the labelled sample, a quarter of which is held out. In each round, a view
    pseudo-labels up to ``batch_size`` documents whose calibrated probability is at least
    ``confidence``, matching the class balance of the labels.
    """

    rounds: int = 2
    max_labelled: int = 20_000
    batch_size: int = 2_000
    confidence: float = 0.9
    regularization: float = 0.01
    max_iterations: int = 20


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a linear map from scores to log-odds, fitted to labels (Platt, 1999)."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(cls, holdout_df: DataFrame, score_cols: Sequence[str]) -> "Calibration":
        """Fit on a DataFrame small enough to collect. Fewer rows shrink the fit toward a simple average."""
        rows = np.array(holdout_df.select(*score_cols, "label").collect()).reshape(
            -1, len(score_cols) + 1
        )
        inputs = np.column_stack((rows[:, :-1], np.ones(len(rows))))
        labels = rows[:, -1]
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        prior = np.append(np.full(len(score_cols), 1 / len(score_cols)), 0)
        weights = prior
        for _ in range(200):
            # Minimise the Jaakkola-Jordan bound on the logistic loss, so that no step overshoots.
            abs_logits = np.maximum(np.abs(inputs @ weights), 1e-6)
            hessian = (
                inputs.T * (np.tanh(abs_logits / 2) / (2 * abs_logits))
            ) @ inputs + np.eye(len(prior))
            weights = np.linalg.solve(hessian, inputs.T @ (targets - 0.5) + prior)
        return cls(tuple(weights[:-1].tolist()), float(weights[-1]))

    def log_odds(self, *scores: Column) -> Column:
        """Return the calibrated log-odds of the positive (good quality) class."""
        return sum(
            (w * score for w, score in zip(self.weights, scores)), F.lit(self.intercept)
        )


@dataclass(frozen=True)
class ViewClassifier:
    """A calibrated classifier for one view."""

    name: str
    model: LogisticRegressionModel
    calibration: Calibration = Calibration((1.0,), 0.0)

    def score(self, features: DataFrame) -> DataFrame:
        """Replace the view's feature vector with its log-odds."""
        log_odds = self.calibration.log_odds(vector_to_array(F.col("rawPrediction"))[1])
        return (
            self.model.transform(features)
            .withColumn(self.name, log_odds)
            .drop("rawPrediction")
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return ``doc_id``, the per-view scores, ``score`` and ``kept`` for each row of ``docs``.

    ``docs`` has ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and ``quality``, 1 for
    good and 0 for bad. Scores are probabilities of good quality, and documents scoring at least 0.5
    are kept.

    Null text is treated as empty, and a null language or source as a separate category. Null labels
    and labels with no matching document are ignored. Multiple labels for a document are resolved by
    majority vote, and a tie leaves it unlabelled. If the training set is missing a class, every
    score is the smoothed positive rate, or 0.5 if the set is empty. Duplicate rows are used once in
    training and get the same score. Texts are never truncated, null ids are unlabelled, other
    columns are ignored, and empty input gives empty output.
    """
    features = stored(extract_features(docs))
    resolved_labels = _majority_vote_labels(labels)
    label_sample = F.broadcast(
        _sample_by_hash(resolved_labels, F.col("doc_id"), settings.max_labelled)
    )
    labelled_df = stored(
        features.join(label_sample, "doc_id").dropDuplicates(["doc_id"])
    )
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(_HOLDOUT_MODULUS)) == 0
    train_df = labelled_df.filter(~is_holdout)
    holdout_df = labelled_df.filter(is_holdout)

    n_examples, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    positive_rate = (n_positive + 1) / (n_examples + 2)
    if 0 < n_positive < n_examples:
        classifiers = co_train(
            features, resolved_labels, train_df, holdout_df, positive_rate, settings
        )
        ensemble = Calibration.fit(_add_view_scores(holdout_df, classifiers), VIEWS)
        features = _add_view_scores(features, classifiers)
        content_score, metadata_score = (_sigmoid(F.col(view)) for view in VIEWS)
        score = _sigmoid(ensemble.log_odds(*map(F.col, VIEWS)))
    else:
        content_score = metadata_score = score = F.lit(positive_rate)
    return features.select(
        "doc_id",
        content_score.alias("content_score"),
        metadata_score.alias("metadata_score"),
        score.alias("score"),
        (score >= 0.5).alias("kept"),
    )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc``, ``doc_id`` and one sparse feature vector per view."""
    text = F.col("text")
    text_length = F.length(text) + 1

    def log2_bin(value: Column, bins_per_doubling: int = 1) -> Column:
        return F.floor(bins_per_doubling * F.log2(value))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / text_length + 1e-3

    def line_duplication_ratio(lines: Column) -> Column:
        return F.size(lines) / F.size(F.array_distinct(lines))

    metadata = {
        "lang": F.col("lang"),
        "source": F.col("source"),
        "size": log2_bin(text_length, 2),
        "line_breaks": log2_bin(match_rate("\n")),
        "line_repeats": log2_bin(let(F.split(text, "\n"), line_duplication_ratio), 2),
        "capitals": log2_bin(match_rate(r"\p{Lu}")),
        "signs": log2_bin(match_rate(r"\p{Punct}"), 2),
    }
    features = docs.select(
        document_key().alias("doc"),
        "doc_id",
        "lang",
        "source",
        text_or_empty().alias("text"),
    ).select(
        "doc",
        "doc_id",
        F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0).alias("tokens"),
        *(
            F.coalesce(x.cast("string"), F.lit("")).alias(name)
            for name, x in metadata.items()
        ),
    )
    for transformer in (
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=_CONTENT_FEATURES),
        Normalizer(inputCol="counts", outputCol="content"),
        FeatureHasher(
            inputCols=[*metadata], outputCol="metadata", numFeatures=_METADATA_FEATURES
        ),
    ):
        features = transformer.transform(features)
    return features.select("doc", "doc_id", *VIEWS)


def co_train(
    features: DataFrame,
    resolved_labels: DataFrame,
    train_df: DataFrame,
    holdout_df: DataFrame,
    positive_rate: float,
    settings: CoTrainingConfig,
) -> list[ViewClassifier]:
    """Fit both views on the training set, then refit after each exchange of pseudo-labels."""
    view_examples = train_df.withColumn("pupil", F.explode(F.array(*map(F.lit, VIEWS))))
    classifiers = _fit_views(view_examples, holdout_df, settings)
    for _ in range(settings.rounds):
        unlabelled_df = (
            _add_view_scores(features, classifiers)
            .join(F.broadcast(view_examples.select("doc")), "doc", "left_anti")
            .join(resolved_labels, "doc_id", "left_anti")
        )
        pseudo_labels = select_pseudo_labels(
            stored(unlabelled_df), positive_rate, settings
        )
        new_examples = features.join(F.broadcast(pseudo_labels), "doc").dropDuplicates(
            ["doc", "pupil"]
        )
        view_examples = view_examples.unionByName(stored(new_examples))
        classifiers = _fit_views(view_examples, holdout_df, settings)
    return classifiers


def select_pseudo_labels(
    scored_df: DataFrame, positive_rate: float, settings: CoTrainingConfig
) -> DataFrame:
    """Sample each view's high-confidence predictions as pseudo-labels for the other view.

    Returns ``doc``, ``label`` and ``pupil``, the view that will train on the label. Documents for
    which that view confidently predicts the opposite class are excluded.
    """
    batches = []
    for teacher, student in (VIEWS, VIEWS[::-1]):
        for label, sign, class_prior in (
            (1.0, 1, positive_rate),
            (0.0, -1, 1 - positive_rate),
        ):
            is_confident = _sigmoid(sign * F.col(teacher)) >= settings.confidence
            is_conflicting = _sigmoid(-sign * F.col(student)) >= settings.confidence
            candidates = scored_df.filter(is_confident & ~is_conflicting)
            batch = _sample_by_hash(
                candidates, F.col("doc"), int(class_prior * settings.batch_size)
            )
            label_columns = {"label": F.lit(label), "pupil": F.lit(student)}
            batches.append(batch.select("doc").withColumns(label_columns))
    return union_all(batches)


def _fit_views(
    view_examples: DataFrame, holdout_df: DataFrame, settings: CoTrainingConfig
) -> list[ViewClassifier]:
    def fit_view(view: str) -> ViewClassifier:
        train_df = view_examples.filter(F.col("pupil") == view).select(view, "label")
        estimator = LogisticRegression(
            featuresCol=view,
            predictionCol="",
            probabilityCol="",
            regParam=settings.regularization,
            maxIter=settings.max_iterations,
            elasticNetParam=_L1_RATIO,
        )
        model = estimator.fit(
            train_df.coalesce(1 + train_df.count() // _EXAMPLES_PER_TASK)
        )
        return ViewClassifier(
            view,
            model,
            Calibration.fit(ViewClassifier(view, model).score(holdout_df), [view]),
        )

    return run_concurrently(view_examples.sparkSession, fit_view, VIEWS)


def _majority_vote_labels(labels: DataFrame) -> DataFrame:
    return stored(
        labels.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("mean"))
        .filter("mean != 0.5")
        .select("doc_id", (F.col("mean") > 0.5).cast("double").alias("label"))
    )


def _sample_by_hash(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, prefiltering so each task emits few rows."""
    hash_fraction = F.pmod(F.xxhash64(key), F.lit(1 << 53)) / (1 << 53)
    candidates = df.filter(hash_fraction * df.count() <= 2 * size + 100)
    return candidates.orderBy(hash_fraction, key).limit(size)


def _add_view_scores(
    features: DataFrame, classifiers: Sequence[ViewClassifier]
) -> DataFrame:
    for classifier in classifiers:
        features = classifier.score(features)
    return features


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
