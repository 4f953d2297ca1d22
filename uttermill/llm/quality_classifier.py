"""Score document quality with regularised quadratic discriminant analysis on text statistics.

Each text is read once and reduced to a small feature vector. Fitting and scoring use only these
vectors, so the model trains on every labelled document without shuffling any text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uttermill.cluster import distribute_package
from uttermill.llm.batches import map_texts
from uttermill.llm.calibration import sigmoid
from uttermill.llm.labels import get_consistent_labels
from uttermill.llm.text_statistics import compute_base_counts, count_characters
from uttermill.llm.words import hash_words

N_FEATURES = 12
# Prevents a feature that is constant in the training data from dominating the distance.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density. ``whitener`` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    prior_log_odds: float
    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_likelihood_ratio = self.good.log_density(features) - self.poor.log_density(
            features
        )
        return sigmoid(self.prior_log_odds + log_likelihood_ratio)


def extract_document_features(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a ``features`` vector for each document.

    Lengths are log-transformed and proportions use the arcsine square root transform, which brings
    both closer to a normal distribution. Null or empty text yields all zeros.
    """
    return map_texts(docs, _compute_features, "features array<double>", keep)


def fit_discriminant(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.1,
) -> Discriminant:
    """Fit the model on all ``doc_id, features`` rows that have a ``label`` (1 is high quality).

    Each class covariance is shrunk towards the pooled covariance by ``pooling`` (more for small
    classes), then towards the pooled variances by ``shrinkage``. Null and conflicting labels are
    ignored. If either class is missing, every document's score is the smoothed positive rate.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    moments = _compute_class_moments(
        features_df.select("doc_id", "features").join(
            get_consistent_labels(labels), "doc_id"
        )
    )
    sizes = moments[:, 0, 0]
    prior_log_odds = float(np.log((sizes[1] + 1) / (sizes[0] + 1)))
    if not sizes.all():
        standard_normal = Gaussian(np.zeros(N_FEATURES), np.eye(N_FEATURES))
        return Discriminant(prior_log_odds, standard_normal, standard_normal)

    means = moments[:, 0, 1:] / sizes[:, None]
    covariances = (
        moments[:, 1:, 1:] / sizes[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=sizes)
    variances = np.diag(np.maximum(np.diag(pooled), _MIN_VARIANCE))
    class_densities = []
    for size, mean, covariance in zip(sizes, means, covariances):
        pooling_weight = max(pooling, N_FEATURES / (N_FEATURES + size))
        shrunk = (1 - shrinkage) * (
            (1 - pooling_weight) * covariance + pooling_weight * pooled
        ) + shrinkage * variances
        class_densities.append(
            Gaussian(mean, np.linalg.inv(np.linalg.cholesky(shrunk)))
        )
    return Discriminant(prior_log_odds, *class_densities)


def score_quality(features_df: DataFrame, model: Discriminant) -> DataFrame:
    """Replace ``features`` with ``score``, the probability that the document is high quality."""
    distribute_package(features_df.sparkSession)

    @F.arrow_udf("double")
    def predict_proba(features: pa.Array) -> pa.Array:
        return pa.array(
            model.probability(features.flatten().to_numpy().reshape(-1, N_FEATURES))
        )

    return features_df.withColumn("score", predict_proba("features")).drop("features")


def _compute_features(texts: pa.Array) -> dict:
    words = hash_words(texts)
    counts = compute_base_counts(texts, words)
    distinct_words, frequencies = words.tally()
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, distinct_words.owners, frequencies - 1)
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    lengths = [words.counts, counts["word_chars"] / n_words, words.counts / n_lines]
    ratios = [
        counts["n_symbols"] / n_chars,
        count_characters(texts, string.ascii_uppercase.encode()) / n_chars,
        count_characters(texts, string.digits.encode()) / n_chars,
        count_characters(texts, b".,;:") / n_chars,
        count_characters(texts, b"!?") / n_chars,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        (words.counts - distinct_words.counts) / n_words,
        max_repeats / n_words,
    ]
    return {
        "features": list(
            np.vstack([np.log1p(lengths), np.arcsin(np.sqrt(ratios))]).T.copy()
        )
    }


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products ``v * v'`` for each label, where ``v = [1, *features]``."""
    size = N_FEATURES + 1
    sums_df = (
        examples.selectExpr("label", "concat(array(1D), features) AS v")
        .selectExpr("label", "v", "posexplode(v) AS (row, factor)")
        .groupBy("label", "row")
        .agg(*(F.expr(f"sum(factor * v[{column}])") for column in range(size)))
    )
    moments = np.zeros((2, size, size))
    for label, row, *values in sums_df.collect():
        moments[label, row] = values
    return moments
