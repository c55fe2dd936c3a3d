"""Test the toxicity and quality classifiers on unseen texts. Insults and noise are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    LONG_ID,
    make_corpus_rows,
    make_documents_df,
    generate_text,
)
from tickloom.llm.quality import (
    QualityModel,
    grade_documents,
    filter_by_quality,
    train_quality,
)
from tickloom.llm.texts import Texts
from tickloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tickloom.llm.training import Sample, draw_sample

INSULTS = ["blockhead", "nincompoop", "schwächling"]
INSULT_VARIANTS = ["BLOCKHEAD!", "blockhed", "nincompooop", "SCHWÄCHLINGE"]


def make_sample(texts: list[str | None], labels: list[int]) -> Sample:
    return Sample(
        pa.array(texts), np.array(labels), np.full(len(texts), 1 / len(texts))
    )


def generate_text_with_words(seed: int, extra_words: list[str]) -> str:
    words = generate_text(seed, 60).split() + extra_words
    return " ".join(random.Random(seed).sample(words, len(words)))


def graded(seed: int) -> tuple[str, int]:
    """Generate a (text, grade) pair. Lower grades contain more noise tokens."""
    grade = (1, 2, 3, 5)[seed % 4]
    return (
        generate_text_with_words(seed, [f"{n}$$$" for n in range(12 * (3 - seed % 4))]),
        grade,
    )


@pytest.fixture(scope="module")
def toxicity() -> ToxicityModel:
    labels = [int(n % 5 == 0) for n in range(400)]
    texts = [
        generate_text_with_words(n, [INSULTS[n % 3]] * 2 * is_toxic)
        for n, is_toxic in enumerate(labels)
    ]
    return ToxicityModel.fit(make_sample([*texts, None, ""], [*labels, 0, 0]))


@pytest.fixture(scope="module")
def quality() -> QualityModel:
    return QualityModel.fit(make_sample(*zip(*map(graded, range(400)), (None, 3))))


@pytest.mark.parametrize("word", INSULTS + INSULT_VARIANTS)
def test_toxicity_detects_insults_and_unseen_spellings(toxicity, word):
    texts = [
        generate_text_with_words(1000, [word] * 3),
        generate_text_with_words(1000, ["harmless"] * 3),
    ]
    toxic_score, benign_score = toxicity.probability(Texts.of(pa.array(texts)))
    assert toxic_score > 0.5 and benign_score < 0.05


def test_toxicity_detects_insults_at_end_of_long_text(toxicity):
    text = generate_text("long", 100_000) + " blockhead" * 4000
    assert toxicity.probability(Texts.of(pa.array([text])))[0] > 0.5


def test_toxicity_flags_single_insult_but_not_word_with_same_suffix(toxicity):
    toxic_score, benign_score = toxicity.probability(
        Texts.join([b"Blockhead!", b"Fresh bread."])
    )
    assert toxic_score > 0.5 > benign_score


def test_every_row_gets_a_toxicity_score(docs, no_docs, toxicity):
    rows = score_toxicity(docs, toxicity).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in make_corpus_rows()]
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in rows)
    assert rows[0].score == rows[1].score == rows[2].score
    assert score_toxicity(no_docs, toxicity).collect() == []


def test_expected_grades_match_labels_on_unseen_texts(spark, quality):
    texts, grades = zip(*map(graded, range(1000, 1100)))
    rows = grade_documents(
        make_documents_df(spark, list(enumerate(texts))), quality, min_grade=3
    ).collect()
    assert (np.diff(quality.thresholds) > 0).all()
    assert np.abs([row.expected_grade for row in rows] - np.array(grades)).mean() < 0.15
    assert [row.kept for row in rows] == [grade >= 3 for grade in grades]


def test_short_text_of_middle_grade_words_scores_above_lowest_grade():
    words_by_grade = [[f"{n}$$$" for n in range(30)], INSULTS, []]
    grades = [n % 3 for n in range(300)]
    texts = [
        generate_text_with_words(n, words_by_grade[grade])
        for n, grade in enumerate(grades)
    ]
    model = QualityModel.fit(make_sample(texts, grades))
    insult_score, noise_score = model.latent(
        Texts.of(pa.array([" ".join(INSULTS), "7$$$ 8$$$ 9$$$"]))
    )
    assert noise_score < model.thresholds[0] < insult_score


def test_every_row_gets_a_grade_and_filter_preserves_columns(docs, no_docs, quality):
    rows = grade_documents(docs, quality, min_grade=3).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in make_corpus_rows()]
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1 for row in rows
    )
    filtered_df = filter_by_quality(docs, quality, min_grade=3)
    retained_ids = [row.doc_id for row in filtered_df.collect()]
    assert filtered_df.columns == docs.columns and LONG_ID in retained_ids
    assert retained_ids == [row.doc_id for row in rows if row.kept]
    assert grade_documents(no_docs, quality, min_grade=3).collect() == []


def test_models_without_labels_flag_nothing(spark, docs):
    labels_df = spark.createDataFrame(
        [(1, None, None)], "doc_id long, toxic int, grade int"
    )
    scores_df = score_toxicity(docs, train_toxicity(docs, labels_df))
    assert scores_df.drop("doc_id").distinct().collect() == [(0.0, 0)]
    grades_df = grade_documents(docs, train_quality(docs, labels_df), min_grade=1)
    assert grades_df.drop("doc_id").distinct().collect() == [(None, 1.0, True)]


def test_models_fit_null_and_blank_texts():
    sample = make_sample([None, "", " ", "\n"], [0, 0, 0, 1])
    texts = Texts.join([b"word"])
    assert ToxicityModel.fit(sample).probability(texts) == pytest.approx(0.25, abs=0.02)
    assert QualityModel.fit(sample).latent(texts) == 0


def test_sample_respects_size_limits_and_weights_by_label_frequency(spark):
    docs = make_documents_df(
        spark, [(n, "x" * (100 if n % 10 else 400)) for n in range(200)]
    )
    rows = [(n, int(n % 10 == 0)) for n in range(300)] + [(0, 0), (1, None), (None, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id long, toxic int")
    sample = draw_sample(docs, labels_df, "toxic", max_rows=30, max_bytes=4000)
    assert np.bincount(sample.labels).tolist() == [15, 5]
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([0.9, 0.1])
