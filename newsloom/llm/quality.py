"""A semi-supervised document quality classifier that learns from few labels by co-training.

One logistic regression model uses only a document's text, the other only its metadata. In each round,
Spark scores all unlabelled documents with both, and each model is refitted on the ground-truth labels
plus the other model's high-confidence pseudo-labels. Both are calibrated on held-out ground-truth
labels, so their log-odds can be summed and an uninformative view contributes little.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count_if,
    expr,
    lit,
    pmod,
    tanh,
    xxhash64,
    zip_with,
)

from newsloom.llm.quality_features import (
    FEATURE_DIMS,
    content_features,
    metadata_features,
    metadata_indices,
)
from newsloom.operators.joins import lookup
from newsloom.workspace import materialize

_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_PENALTIES = {"content": 0.05, "metadata": 5.0}
_WEAK_PENALTY = 0.1
_FOLDS = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training configuration. The models are fitted on the driver, on samples of bounded size.

    Training uses at most `max_labelled` labelled documents. Each view's pseudo-label limit grows by
    `pseudo_labels` in each of the `rounds`. Pseudo-labels are sampled from all documents that the other
    view classifies with a calibrated probability of at least `confidence`. Sampling is hash-based, so
    runs are reproducible.
    """

    rounds: int = 3
    confidence: float = 0.9
    max_labelled: int = 20_000
    pseudo_labels: int = 2_000


class LinearModel(NamedTuple):
    """A linear model that maps features to log-odds."""

    weights: np.ndarray
    bias: float

    def of_rows(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def of_column(self, features: Column) -> Column:
        weights = expr(
            f"array({', '.join(f'{weight!r}D' for weight in self.weights.tolist())})"
        )
        terms = zip_with(features, weights, lambda feature, weight: feature * weight)
        return aggregate(terms, lit(self.bias), lambda acc, term: acc + term)


@dataclass(frozen=True)
class QualityModel:
    """Calibrated models (`views`), positive-class `prior` log-odds and pseudo-label counts (`received`)."""

    views: dict[str, LinearModel]
    prior: float
    received: dict[str, int]

    def probability(self, content: Column, metadata: Column) -> Column:
        """Return the probability of high quality, assuming the views are independent given the class."""
        logit_sum = self.views["content"].of_column(content) + self.views[
            "metadata"
        ].of_column(metadata)
        return _sigmoid(logit_sum - self.prior)


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Score each row of `docs`, returning doc_id, each view's probability, the combined `quality` and `kept`.

    `docs` has doc_id, text, lang, source and n_chars, and `labels` has doc_id and a quality of 0 or 1.
    A document is kept if its quality is at least `threshold`. Null text is treated as empty, and null
    metadata as its own category. Label rows containing a null are ignored. Multiple labels are resolved
    by majority vote, with ties counted as positive. Without any labels, every quality is 0.5. The
    output has one row per input row.
    """
    examples = build_labelled_features(docs, labels)
    model = co_train(examples, training)
    view_scores = [
        _sigmoid(model.views[view].of_column(col(view))).alias(f"{view}_score")
        for view in FEATURE_DIMS
    ]
    quality = model.probability(col("content"), col("metadata")).alias("quality")
    return examples.select("doc_id", *view_scores, quality).withColumn(
        "kept", col("quality") >= threshold
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Filter `docs` to the rows that `score_documents` keeps. Text is read twice and never shuffled."""
    model = co_train(build_labelled_features(docs, labels), training)
    return docs.filter(
        model.probability(content_features(), metadata_features(metadata_indices()))
        >= threshold
    )


def build_labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each document's doc_id, `content` and `metadata` features, and `label` (null if unlabelled)."""
    votes = labels.select("doc_id", col("quality").cast("double")).dropna()
    majority_labels = votes.groupBy("doc_id").agg(
        (avg("quality") >= 0.5).cast("double").alias("label")
    )
    features = docs.select(
        "doc_id", content_features().alias("content"), metadata_indices().alias("slots")
    )
    examples = materialize(
        lookup(features, majority_labels.hint("merge"), ["doc_id"], "left")
    )
    return examples.withColumn("metadata", metadata_features(col("slots"))).drop(
        "slots"
    )


def co_train(
    examples: DataFrame, training: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train the content and metadata models on the output of `build_labelled_features`."""
    labelled = examples.filter("label IS NOT NULL")
    unlabelled = examples.filter("label IS NULL")
    ground_truth = _collect_sample(
        labelled, labelled.count(), training.max_labelled, *FEATURE_DIMS
    )
    models = {
        view: _fit_calibrated(view, ground_truth, ground_truth[:0])
        for view in FEATURE_DIMS
    }
    pseudo_label_counts = dict.fromkeys(models, 0)

    min_logit = math.log(training.confidence / (1 - training.confidence))
    for round_num in range(1, training.rounds + 1):
        logits = {view: model.of_column(col(view)) for view, model in models.items()}
        is_confident = {view: F.abs(logits[view]) >= min_logit for view in models}
        confident_counts = unlabelled.agg(
            *[count_if(is_confident[view]).alias(view) for view in models]
        ).first()
        for teacher, student in _OTHER_VIEW.items():
            candidates = unlabelled.filter(is_confident[teacher]).withColumn(
                "label", (logits[teacher] > 0).cast("double")
            )
            pseudo_labelled = _collect_sample(
                candidates,
                confident_counts[teacher],
                round_num * training.pseudo_labels,
                student,
            )
            models[student], pseudo_label_counts[student] = _fit_calibrated(
                student, ground_truth, pseudo_labelled
            ), len(pseudo_labelled)
    return QualityModel(
        models, _fit_prior(ground_truth["label"].to_numpy()), pseudo_label_counts
    )


def _sigmoid(logit: Column) -> Column:
    return (1 + tanh(logit / 2)) / 2


def _collect_sample(df: DataFrame, n_rows: int, limit: int, *views: str) -> pa.Table:
    """Collect the label and `views` for at most `limit` of the `n_rows` rows, in deterministic hash order."""
    hash_fraction = pmod(xxhash64("doc_id", "content"), lit(2**40)) / 2**40
    sampled = df.filter(hash_fraction * n_rows < limit).select(
        hash_fraction.alias("draw"), "label", *views
    )
    return sampled.orderBy("draw", "label", *views).limit(min(n_rows, limit)).toArrow()


def _fit_calibrated(
    view: str, ground_truth: pa.Table, pseudo_labelled: pa.Table
) -> LinearModel:
    """Fit one view on true and pseudo-labels, then apply Platt scaling fitted on held-out true labels."""
    true_labels = ground_truth["label"].to_numpy()
    features = np.concatenate(
        [
            _to_feature_matrix(ground_truth, view),
            _to_feature_matrix(pseudo_labelled, view),
        ]
    )
    labels = np.concatenate([true_labels, pseudo_labelled["label"].to_numpy()])
    folds = np.concatenate(
        [np.arange(len(ground_truth)) % _FOLDS, np.full(len(pseudo_labelled), -1)]
    )
    held_out_logits = np.zeros(len(labels))
    for fold in range(_FOLDS):
        fold_model = _fit_logistic(
            features[folds != fold], labels[folds != fold], _PENALTIES[view]
        )
        held_out_logits[folds == fold] = fold_model.of_rows(features[folds == fold])
    (slope,), intercept = _fit_logistic(
        held_out_logits[: len(ground_truth), None], true_labels, _WEAK_PENALTY
    )
    if slope <= 0:
        return LinearModel(np.zeros(FEATURE_DIMS[view]), _fit_prior(true_labels))
    full_model = _fit_logistic(features, labels, _PENALTIES[view])
    return LinearModel(
        slope * full_model.weights, float(slope * full_model.bias + intercept)
    )


def _to_feature_matrix(sample: pa.Table, view: str) -> np.ndarray:
    return (
        sample[view]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), FEATURE_DIMS[view])
    )


def _fit_prior(labels: np.ndarray) -> float:
    return _fit_logistic(np.empty((len(labels), 0)), labels, _WEAK_PENALTY).bias


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> LinearModel:
    """Fit an L2-regularized logistic regression using Newton's method with step halving."""
    feature_means = features.sum(axis=0, dtype=np.float64) / max(len(features), 1)
    inputs = np.column_stack([features - feature_means, np.ones(len(features))])
    l2_penalties = np.append(np.full(features.shape[1], penalty), _WEAK_PENALTY)

    def compute_loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + l2_penalties @ weights**2 / 2
        )

    weights = np.zeros(inputs.shape[1])
    while True:
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (probs - labels) + l2_penalties * weights
        weighted_inputs = inputs * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_inputs.T @ weighted_inputs + np.diag(l2_penalties), gradient
        )
        if gradient @ step < 1e-4:
            return LinearModel(
                weights[:-1], float(weights[-1] - feature_means @ weights[:-1])
            )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
