"""Test substring and suffix deduplication against brute-force n-gram references."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    collect_by_id,
    make_documents_df,
    find_true_runs,
    texts_by_id,
)
from tickloom.llm import suffix_dedup
from tickloom.llm.arrays import sizes_to_offsets, mix64
from tickloom.llm.spans import Spans
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.suffix_dedup import multikey_quicksort, remove_earlier_seen
from tickloom.llm.winnowing import seed_hashes, winnow


def reference_repeated_passages(texts: dict[int, str], length: int) -> dict[int, dict]:
    def get_ngrams(words: list[bytes]) -> list[tuple]:
        return [
            tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)
        ]

    words_by_id = {doc_id: text.encode().split() for doc_id, text in texts.items()}
    counts = Counter(
        ngram for words in words_by_id.values() for ngram in get_ngrams(words)
    )
    result = {}
    for doc_id, words in words_by_id.items():
        removed = [False] * len(words)
        for pos, ngram in enumerate(get_ngrams(words)):
            if counts[ngram] > 1:
                removed[pos : pos + length] = [True] * length
        kept_text = b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        ).decode()
        result[doc_id] = dict(
            n_words=len(words),
            n_removed=sum(removed),
            spans=find_true_runs(removed),
            kept_text=kept_text,
        )
    return result


def reference_previously_seen_spans(
    texts: dict[int, str], length: int
) -> dict[int, dict]:
    first_id_by_ngram, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        removed = [False] * len(data)
        for pos in range(len(data) - length + 1):
            if first_id_by_ngram.setdefault(data[pos : pos + length], doc_id) < doc_id:
                removed[pos : pos + length] = [True] * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        result[doc_id] = dict(
            n_bytes=len(data),
            n_removed=sum(removed),
            spans=find_true_runs(removed),
            kept=kept_bytes,
        )
    return result


def make_two_letter_rows(separator: str) -> list[tuple[int, str]]:
    """Generate texts in which nearly every seed is frequent and about half the windows repeat."""
    rng = np.random.default_rng(7)
    return [
        (n, separator.join(rng.choice(["a", "b"], rng.integers(60))))
        for n in range(150)
    ]


def test_remove_repeated_passages_matches_brute_force(docs, texts):
    assert collect_by_id(remove_repeated_passages(docs)) == reference_repeated_passages(
        texts, 35
    )


def test_repeated_passages_are_found_across_salts(spark, large_corpus_routes):
    rows = make_two_letter_rows(" ")
    result_df = remove_repeated_passages(make_documents_df(spark, rows), min_words=14)
    assert collect_by_id(result_df) == reference_repeated_passages(
        texts_by_id(rows), 14
    )


def test_remove_earlier_seen_matches_brute_force(docs, texts):
    assert collect_by_id(remove_earlier_seen(docs)) == reference_previously_seen_spans(
        texts, 50
    )


def test_equal_suffixes_are_compared_across_bucket_boundaries(
    spark, large_corpus_routes
):
    rows = make_two_letter_rows("") + [
        (-n, "abab" * 10 + "b" * n) for n in range(1, 50)
    ]
    result_df = remove_earlier_seen(
        make_documents_df(spark, rows), min_bytes=14, bucket_suffixes=300
    )
    assert collect_by_id(result_df) == reference_previously_seen_spans(
        texts_by_id(rows), 14
    )


def test_long_repetitive_text_is_partitioned_across_buckets(spark, monkeypatch):
    def sort_with_size_check(rows: np.ndarray) -> np.ndarray:
        assert len(rows) < 8000
        return multikey_quicksort(rows)

    monkeypatch.setattr(suffix_dedup, "multikey_quicksort", sort_with_size_check)
    rows = [(1, "a" * 30_000), (2, "b" + "a" * 60)]
    result_df = remove_earlier_seen(
        make_documents_df(spark, rows), bucket_suffixes=4000
    )
    assert collect_by_id(result_df) == reference_previously_seen_spans(
        texts_by_id(rows), 50
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_earlier_seen])
def test_empty_input_returns_no_rows(no_docs, remove):
    assert remove(no_docs).collect() == []


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=19, max_size=19), max_size=60
    )
)
def test_multikey_quicksort_orders_rows_lexicographically(rows):
    matrix = np.array(rows * 2, np.uint8).reshape(-1, 19)
    assert matrix[multikey_quicksort(matrix)].tolist() == sorted(rows * 2)


@given(st.lists(st.lists(st.integers(0, 2), max_size=30), max_size=5))
def test_every_window_maps_to_exactly_one_contained_anchor(texts):
    symbols = mix64(np.array(sum(texts, []), int))
    offsets = sizes_to_offsets([len(text) for text in texts])
    anchors = winnow(
        seed_hashes(symbols, range(3), len(symbols)), offsets, seed=3, length=8
    )
    anchor_spans = zip(anchors.position - anchors.lead, anchors.position + anchors.tail)
    window_starts = [
        pos for start, stop in anchor_spans for pos in range(start, stop - 7)
    ]
    assert window_starts == [
        pos
        for start, stop in zip(offsets, offsets[1:])
        for pos in range(start, stop - 7)
    ]
    assert (anchors.lead <= 5).all() and (anchors.tail <= 8).all()


def test_adjacent_and_overlapping_spans_merge_only_within_a_text():
    spans = Spans(
        *np.array([(7, 4, 9), (-1, 5, 9), (7, 0, 4), (7, 1, 2), (-1, 0, 4)]).T
    )
    assert np.transpose(spans.merged()).tolist() == [[-1, 0, 4], [-1, 5, 9], [7, 0, 9]]
