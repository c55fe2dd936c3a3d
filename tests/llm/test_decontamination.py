import math
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    collect_by_id,
    make_documents_df,
    generate_text,
    find_true_runs,
)
from tickloom.llm.decontamination import decontaminate, select_uncontaminated
from tickloom.llm.suffix_automaton import SuffixAutomaton

WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
# Synthetic test data.
BENCHMARK_ITEMS = [
    (2, generate_text("passage", 60)),
    (10, generate_text("passage", 12).replace(" ", ", ")),
    (10, generate_text("passage", 12).replace(" ", ", ")),
    (3, generate_text("article", 9) + " and then something else entirely"),
    (4, "TWO words!"),
    (5, "spam spam spam"),
    (6, "..."),
    (7, None),
    (None, generate_text(305, 14)),
]


@pytest.fixture
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string").coalesce(
        1
    )


def reference_contamination(
    texts: dict[int, str], coverage: float = 1.0
) -> dict[int, dict]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in BENCHMARK_ITEMS:
        words = WORD_PATTERN.findall((text or "").encode().lower())
        width = min(10, math.ceil(coverage * len(words)))
        for pos in range(len(words) - width + 1 if words else 0):
            item_ids_by_ngram[tuple(words[pos : pos + width])].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in texts.items():
        matches = list(WORD_PATTERN.finditer(text.encode().lower()))
        words = [match[0] for match in matches]
        hit_mask = [False] * len(matches)
        item_ids = set()
        for width in widths:
            for pos in range(len(words) - width + 1):
                if (ngram := tuple(words[pos : pos + width])) in item_ids_by_ngram:
                    hit_mask[pos : pos + width] = [True] * width
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        clean_bytes = bytearray(text.encode())
        for span in reversed(find_true_runs(hit_mask)):
            del clean_bytes[
                matches[span["start"]].start() : matches[span["stop"] - 1].end()
            ]
        result[doc_id] = {
            "spans": find_true_runs(hit_mask),
            "item_ids": sorted(map(str, item_ids)),
            "n_words": len(words),
            "n_hit": sum(hit_mask),
            "clean_text": clean_bytes.decode(),
            "contaminated": any(hit_mask),
        }
    return result


def test_decontaminate_matches_brute_force_ngram_lookup(docs, texts, items):
    assert collect_by_id(
        decontaminate(docs, items).drop("longest_match")
    ) == reference_contamination(texts)


def test_partial_coverage_matches_across_multiple_automata(docs, texts, items):
    actual = collect_by_id(
        decontaminate(docs, items, min_coverage=0.5, max_index_bytes=250)
    )
    assert max(row.pop("longest_match") for row in actual.values()) == 60
    assert actual == reference_contamination(texts, 0.5)


def test_long_item_requires_ten_matching_words(spark, items):
    nine_words = generate_text("passage", 9)
    ten_words = generate_text("passage", 10)
    actual = collect_by_id(
        decontaminate(
            make_documents_df(spark, [(1, f"({nine_words})"), (2, f"({ten_words})")]),
            items,
        )
    )
    assert (actual[1]["clean_text"], actual[1]["item_ids"]) == (f"({nine_words})", [])
    assert (actual[2]["clean_text"], actual[2]["item_ids"]) == ("()", ["10", "2"])
    assert [actual[doc_id]["longest_match"] for doc_id in (1, 2)] == [0, 10]


@pytest.mark.parametrize("max_index_bytes", [10_000, 250])
def test_select_uncontaminated_preserves_clean_documents(
    docs, texts, items, max_index_bytes
):
    clean_df = select_uncontaminated(docs, items, max_index_bytes=max_index_bytes)
    clean_ids = [
        doc_id
        for doc_id, row in reference_contamination(texts).items()
        if not row["contaminated"]
    ]
    assert clean_df.columns == docs.columns
    actual = {
        doc_id: row["text"] or "" for doc_id, row in collect_by_id(clean_df).items()
    }
    assert actual == {doc_id: texts[doc_id] for doc_id in clean_ids}


def test_select_uncontaminated_avoids_shuffle_without_broadcast(
    spark, items, large_corpus_routes, capsys
):
    clean_df = select_uncontaminated(
        make_documents_df(spark, [(1, "two words"), (2, "three words")]), items
    )
    clean_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert list(collect_by_id(clean_df)) == [2]


def test_empty_tables(docs, no_docs, texts, items):
    assert select_uncontaminated(no_docs, items).collect() == []
    assert (
        collect_by_id(select_uncontaminated(docs, items.limit(0))).keys()
        == texts.keys()
    )
    assert decontaminate(no_docs, items).collect() == []
    actual = collect_by_id(decontaminate(docs, items.limit(0)))
    assert {doc_id: row["clean_text"] for doc_id, row in actual.items()} == texts


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_automaton_tracks_the_longest_match_at_every_token(sequences, text):
    steps = SuffixAutomaton(sequence.encode() for sequence in sequences).walk(
        text.encode()
    )
    for end, (_, match_length) in enumerate(steps, 1):
        suffix_lengths = [
            n
            for n in range(end + 1)
            if any(text[end - n : end] in s for s in sequences)
        ]
        assert match_length == max(suffix_lengths, default=0)
