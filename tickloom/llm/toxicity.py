"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017).

A text is represented by the mean embedding of its words and their character n-grams, and a linear
softmax layer maps that to probabilities. A misspelling unseen in training still shares most of its
n-grams, and therefore their embeddings, with the intended word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    parent_indices,
    segment_sums,
)
from tickloom.llm.corpus import text_score
from tickloom.llm.texts import NOT_ALPHANUMERIC, Texts, text_slices
from tickloom.llm.training import Adam, SparseRows, Sample, draw_sample, sigmoid

_BUCKET_BITS = 21
_NGRAM_SIZES = range(3, 7)
# Smooth each mean with this many zero vectors (a sentence or two of subwords), so that one
# spurious word match cannot dominate the score of a short text.
_NEUTRAL_SUBWORDS = 800
# A two-class softmax depends only on this difference of its logits.
_CONTRAST = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray
    """The subword hash buckets that have an embedding. All others map to the zero vector."""
    embeddings: np.ndarray
    output: np.ndarray
    """Output layer weights, mapping the mean embedding to the clean and toxic logits."""
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: Sample,
        dimensions: int = 16,
        epochs: int = 100,
        min_g_statistic: float = 11.0,
        min_lift: float = 6.0,
    ) -> ToxicityModel:
        """Jointly train the embeddings and softmax layer by minimising cross-entropy loss.

        A subword gets an embedding only if it is at least ``min_lift`` times as frequent in toxic
        texts as in clean ones, with a G statistic of at least ``min_g_statistic``. This avoids
        overfitting to rare words, or learning a language or topic as evidence that a text is clean.
        """
        is_toxic = sample.labels > 0
        output = Adam(np.random.default_rng(0).normal(size=(dimensions, 2)), rate=0.7)
        if is_toxic.all() or not is_toxic.any():
            single_class_bias = np.array([0, np.inf if is_toxic.any() else -np.inf])
            return cls(
                np.zeros(0, int),
                np.zeros((0, dimensions)),
                output.values,
                single_class_bias,
            )

        word_counts, subwords = _vectorize_sample(sample)
        lengths = word_counts.dot(subwords.sizes) + _NEUTRAL_SUBWORDS
        feature_mask = _select_toxic_subwords(
            word_counts, subwords, is_toxic, min_g_statistic, min_lift
        )
        subwords = subwords.only(feature_mask)

        toxic_prior = sample.weights @ is_toxic
        bias = Adam(np.log([1 - toxic_prior, toxic_prior]), rate=0.05)
        embeddings = Adam(
            np.zeros((feature_mask.sum(), dimensions), np.float32), rate=0.7, floor=1e-6
        )
        for _ in range(epochs):
            direction = (output.values @ _CONTRAST).astype(np.float32)
            logits = (
                word_counts.dot(subwords.dot(embeddings.values @ direction)) / lengths
            )
            errors = sample.weights * (
                sigmoid(logits + bias.values @ _CONTRAST) - is_toxic
            )
            word_grads = word_counts.transposed_dot(
                errors / lengths, len(subwords.sizes)
            )
            subword_grads = subwords.transposed_dot(word_grads, len(embeddings.values))
            output.step(np.outer(subword_grads @ embeddings.values, _CONTRAST))
            embeddings.step(np.outer(subword_grads, direction))
            bias.step(errors.sum() * _CONTRAST)
        return cls(
            np.flatnonzero(feature_mask), embeddings.values, output.values, bias.values
        )

    def probability(self, texts: Texts) -> np.ndarray:
        word_counts, vocabulary = _count_words(texts)
        subwords = _extract_subwords(vocabulary)
        lengths = word_counts.dot(subwords.sizes) + _NEUTRAL_SUBWORDS
        return sigmoid(
            word_counts.dot(subwords.dot(self._effects)) / lengths
            + self.bias @ _CONTRAST
        )

    @cached_property
    def _effects(self) -> np.ndarray:
        """One weight per subword, which suffices as averaging and the output layer are linear."""
        weights = np.zeros(1 << _BUCKET_BITS, np.float32)
        weights[self.buckets] = self.embeddings @ self.output @ _CONTRAST
        return weights


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 16 << 20
) -> ToxicityModel:
    """Train a model from ``labels``, which has columns ``doc_id`` and ``toxic`` (0, 1 or null).

    The model is fitted on a sample of at most ``max_rows`` texts and ``max_bytes`` bytes. It scores
    every text 0 if there are no toxic examples, and 1 if there are only toxic examples.
    """
    return ToxicityModel.fit(draw_sample(docs, labels, "toxic", max_rows, max_bytes))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold).

    Null or empty text maps to the zero vector, so its score depends only on the bias. Duplicate
    rows and rows with a null id are scored like any other.
    """
    scored = docs.select(
        "doc_id", text_score(model.probability, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _count_words(texts: Texts) -> tuple[SparseRows, pa.Array]:
    """Return the document-term count matrix and its vocabulary."""
    words = texts.lower().words(NOT_ALPHANUMERIC)
    encoded = words.spaced.to_arrow().dictionary_encode()
    counts = SparseRows.of_counts(
        parent_indices(words.counts), encoded.indices.to_numpy(), len(texts)
    )
    return counts, encoded.dictionary


def _extract_subwords(vocabulary: pa.Array) -> SparseRows:
    blocks = (Texts.of(vocabulary[rows]) for rows in text_slices(vocabulary, 1 << 16))
    return SparseRows.stack(map(_hash_subwords, blocks))


def _hash_subwords(spaced: Texts) -> SparseRows:
    """Hash each space-terminated word and its character n-grams. Spaces mark word boundaries."""
    lowered = " " + spaced.raw.decode(errors="replace").lower()
    code_points = np.frombuffer(lowered.encode("utf-32-le"), np.uint32)
    boundaries = np.flatnonzero(code_points == ord(" "))
    remaining = (
        np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(boundaries[-1]) + 1
    )
    char_hashes = np.append(mix64(code_points), np.zeros(_NGRAM_SIZES.stop, np.uint64))

    hashes = np.empty((len(remaining), len(_NGRAM_SIZES) + 1), np.int32)
    is_valid = np.zeros(hashes.shape, bool)
    rolling_hash = np.zeros(len(remaining), np.uint64)
    for size in range(1, _NGRAM_SIZES.stop):
        rolling_hash = (
            rolling_hash + char_hashes[size - 1 : size - 1 + len(remaining)]
        ) * GOLDEN_RATIO_64
        if size in _NGRAM_SIZES:
            column = _NGRAM_SIZES.index(size)
            hashes[:, column], is_valid[:, column] = (
                rolling_hash >> 64 - _BUCKET_BITS,
                remaining >= size,
            )
    word_hashes = segment_sums(
        mix64(char_hashes[: len(remaining)] + remaining.view(np.uint64)), boundaries
    )
    hashes[boundaries[:-1], -1], is_valid[boundaries[:-1], -1] = (
        word_hashes >> 64 - _BUCKET_BITS,
        True,
    )
    columns = hashes[is_valid]
    return SparseRows(
        columns,
        np.ones(len(columns), np.int8),
        sizes_to_offsets(is_valid.sum(axis=1))[boundaries],
    )


def _vectorize_sample(sample: Sample) -> tuple[SparseRows, SparseRows]:
    """Return the sample's document-term matrix and word-subword matrix."""
    counts, vocabularies = zip(*map(_count_words, sample.blocks()))
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    index_maps = np.split(
        encoded.indices.to_numpy(), np.cumsum([*map(len, vocabularies)])
    )
    for block_counts, index_map in zip(counts, index_maps):
        block_counts.columns[:] = index_map[block_counts.columns]
    return SparseRows.stack(counts), _extract_subwords(encoded.dictionary)


def _select_toxic_subwords(
    word_counts: SparseRows,
    subwords: SparseRows,
    is_toxic: np.ndarray,
    min_g_statistic: float,
    min_lift: float,
) -> np.ndarray:
    """Return a mask of subwords associated with the toxic class, counting words once per text."""
    word_presence = SparseRows(
        word_counts.columns,
        np.ones(len(word_counts.columns), np.int8),
        word_counts.bounds,
    )
    doc_freqs = (
        word_presence.transposed_dot(mask, len(subwords.sizes))
        for mask in (is_toxic, ~is_toxic)
    )
    counts = np.stack(
        [subwords.transposed_dot(freqs, 1 << _BUCKET_BITS) for freqs in doc_freqs]
    )
    feature_mask = counts.sum(axis=0) > 1
    observed = counts[:, feature_mask].astype(float) + 1e-9
    totals = counts.sum(axis=1, keepdims=True, dtype=float) + 1
    ratio_to_expected = observed / (observed.sum(axis=0) * totals / totals.sum())
    g_statistic = 2 * (observed * np.log(ratio_to_expected)).sum(axis=0)
    lift = ratio_to_expected[0] / ratio_to_expected[1]
    feature_mask[np.flatnonzero(feature_mask)] = (g_statistic >= min_g_statistic) & (
        lift >= min_lift
    )
    return feature_mask
