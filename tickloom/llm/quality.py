"""Document quality grading with ordinal cumulative-link regression (McCullagh, 1980).

A single weight vector maps a text's hashed features to a latent quality score. Ordered thresholds
divide that scale into grades: the probability of a given grade or higher is
``sigmoid(latent - threshold)``. All grades share the weights, so their tail probabilities never
cross.

Each word produces four features: its hash, its shape, and the distances to the previous occurrences
of the word and of the bigram ending at it. The last three are structural features, which generalise
to languages not seen in training.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import group_by_key, mix64, parent_indices
from tickloom.llm.corpus import text_score
from tickloom.llm.texts import Texts, Words
from tickloom.llm.training import Adam, SparseRows, Sample, draw_sample, sigmoid

# Word features hash into the first half of the weights, structural features into the second.
_HALF_NUM_FEATURES = 1 << 17
# Pseudocounts added to the word count when normalising features. Structural features are reliable
# after a few words. Word features need more smoothing, so that two predictive words in a short
# sentence do not carry the same weight as a full page of them.
_FORM_SMOOTHING = 4
_WORD_SMOOTHING = 64

_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    _LOWERCASE_BYTES + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LOWERCASE_BYTES) + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class QualityModel:
    grades: np.ndarray
    """Distinct grades seen in training, in ascending order."""
    thresholds: np.ndarray
    """Thresholds between consecutive grades, in ascending order."""
    weights: np.ndarray

    @classmethod
    def fit(cls, sample: Sample, epochs: int = 80) -> QualityModel:
        """Jointly fit the weights and thresholds to the sample by maximum likelihood."""
        grades, rank = np.unique(sample.labels, return_inverse=True)
        weights = Adam(
            np.zeros(2 * _HALF_NUM_FEATURES, np.float32), rate=1.0, floor=1e-4
        )
        if len(grades) < 2:
            return cls(grades, np.zeros(0), weights.values)

        features = SparseRows.stack(map(_extract_features, sample.blocks()))
        cumulative_probs = np.cumsum(np.bincount(rank, sample.weights))[:-1]
        logits = np.log(cumulative_probs / (1 - cumulative_probs))
        # Optimise the first threshold and the log of each gap so the thresholds stay ordered.
        threshold_params = Adam(np.append(logits[0], np.log(np.diff(logits))), rate=0.1)
        for _ in range(epochs):
            edges = np.concatenate(
                [[-np.inf], _compute_thresholds(threshold_params.values), [np.inf]]
            )
            latent = features.dot(weights.values)
            cdf_lower = sigmoid(edges[rank] - latent)
            cdf_upper = sigmoid(edges[rank + 1] - latent)
            gap_term = 1 / np.expm1(np.minimum(np.diff(edges), 50))[rank]
            grad_lower = sample.weights * (cdf_lower + gap_term)
            grad_upper = sample.weights * (cdf_upper - 1 - gap_term)
            weights.step(
                features.transposed_dot(
                    -grad_lower - grad_upper, 2 * _HALF_NUM_FEATURES
                )
            )
            grad_thresholds = (
                np.bincount(rank, grad_lower)[1:] + np.bincount(rank, grad_upper)[:-1]
            )
            threshold_params.step(
                np.cumsum(grad_thresholds[::-1])[::-1]
                * np.append(1, np.exp(threshold_params.values[1:]))
            )
        return cls(grades, _compute_thresholds(threshold_params.values), weights.values)

    def latent(self, texts: Texts) -> np.ndarray:
        return _extract_features(texts).dot(self.weights)

    def tail_probability(self, latent: Column, min_grade: int) -> Column:
        """Return the probability of ``min_grade`` or higher, or 1 if the model is untrained."""
        n_lower_grades = int(np.searchsorted(self.grades, min_grade))
        if 0 < n_lower_grades < len(self.grades):
            return 1 / (1 + F.exp(float(self.thresholds[n_lower_grades - 1]) - latent))
        return F.lit(float(n_lower_grades == 0))

    def expected_grade(self, latent: Column) -> Column:
        """Return the probability-weighted mean grade, or null if the model is untrained."""
        grades = self.grades.tolist()
        grade_pairs = zip(grades, grades[1:])
        increments = (
            (high - low) * self.tail_probability(latent, high)
            for low, high in grade_pairs
        )
        return sum(increments, F.lit(min(grades, default=None)).cast("double"))


def train_quality(
    docs: DataFrame, ratings: DataFrame, max_rows: int = 6000, max_bytes: int = 16 << 20
) -> QualityModel:
    """Train a model on ``ratings``, which has ``doc_id`` and an integer ``grade`` (higher is better).

    The model is fitted on a sample of at most ``max_rows`` texts and ``max_bytes``. Null grades
    are ignored. If the sample has only one distinct grade, the model predicts it for every text.
    """
    return QualityModel.fit(draw_sample(docs, ratings, "grade", max_rows, max_bytes))


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    A row is kept if its probability of ``min_grade`` or higher is at least ``min_probability``.
    Null or empty text has no features, so its grade depends only on the thresholds. Duplicate rows
    and rows with a null id are graded like any other.
    """
    latent = F.col("latent")
    tail_prob = model.tail_probability(latent, min_grade)
    return docs.select(
        "doc_id", text_score(model.latent, F.col("text")).alias("latent")
    ).select(
        "doc_id",
        model.expected_grade(latent).alias("expected_grade"),
        tail_prob.alias("tail_probability"),
        (tail_prob >= min_probability).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows ``grade_documents`` keeps, preserving all columns without a shuffle."""
    latent = text_score(model.latent, F.col("text"))
    return docs.where(model.tail_probability(latent, min_grade) >= min_probability)


def _compute_thresholds(params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(params[0], np.exp(params[1:])))


def _extract_features(texts: Texts) -> SparseRows:
    words = texts.words()
    text_idx = parent_indices(words.counts)
    hashes = words.spaced.hashes()
    bigrams = hashes.copy()
    bigrams[1:] += mix64(hashes[:-1]) * (text_idx[1:] == text_idx[:-1])
    structural = (
        _compute_word_shapes(words),
        _log_repeat_distances(hashes, text_idx),
        _log_repeat_distances(bigrams, text_idx),
    )
    features = [mix64(hashes) % _HALF_NUM_FEATURES]
    features += [
        _HALF_NUM_FEATURES + mix64(mix64(values) + i) % _HALF_NUM_FEATURES
        for i, values in enumerate(structural)
    ]
    counts = SparseRows.of_counts(
        np.tile(text_idx, len(features)),
        np.concatenate(features).view(np.int64),
        len(texts),
    )
    smoothing = np.where(
        counts.columns < _HALF_NUM_FEATURES, _WORD_SMOOTHING, _FORM_SMOOTHING
    )
    counts.values[:] /= np.repeat(words.counts, counts.sizes) + smoothing
    return counts


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Encode the first byte and last two bytes of each word as its shape.

    Lowercase letters, uppercase letters and digits are each collapsed to one character class.
    """
    char_classes = np.frombuffer(
        words.spaced.raw.translate(_WORD_SHAPE_TABLE), np.uint8
    )
    first = words.spaced.bounds[:-1]
    last = words.spaced.bounds[1:] - 2
    positions = first, np.maximum(first, last - 1), last
    return sum(
        char_classes[pos].astype(np.int64) << 8 * i for i, pos in enumerate(positions)
    )


def _log_repeat_distances(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to the previous equal hash in the text, or 0 if none."""
    order, bounds = group_by_key((hashes >> 24).view(np.int64))
    distances = np.diff(order, prepend=0)
    distances[bounds[:-1]] = 0
    distances *= text_idx[order] == text_idx[order - distances]
    log_distances = np.empty(len(order), np.int64)
    log_distances[order] = np.frexp(distances)[1]
    return log_distances
