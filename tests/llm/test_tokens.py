"""Test encoding, packing and token files against reference tokenization of the full text."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.made_up import (
    collect_by_id,
    make_documents_df,
    generate_text,
    get_source,
)
from tickloom.llm.grammar import Grammar
from tickloom.llm.packing import DeficitRoundRobin, assemble_sequences, pack_mixture
from tickloom.llm.texts import Texts
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokenizing import Encoder, resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\x85\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}\x1c\0",
    *".,!'<|>éΣİ語😀aZ7",
    *("  ", "\n\n", "'s", "'ll", "word", " the", "<|endoftext|>", "x" * 30),
]


class Vocabulary:
    def __init__(self, spark, path: str, end_id: int) -> None:
        self.encoder = Encoder.load(spark, path, end_id)
        self._tokenizer = Tokenizer.from_file(path)

    def ids(self, text: str) -> list[int]:
        return [
            *self._tokenizer.encode(text, add_special_tokens=False).ids,
            self.encoder.end_id,
        ]

    def assert_encodes(self, texts: list[str]) -> None:
        ids, offsets = self.encoder.encode(
            Texts.join([text.encode() for text in texts])
        )
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            *map(self.ids, texts)
        ]


@pytest.fixture(scope="module")
def byte_level(spark) -> Vocabulary:
    return Vocabulary(spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0)


@pytest.fixture(scope="module")
def word_level(spark) -> Vocabulary:
    return Vocabulary(spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def group_rows(rows: list[dict], key: str, order: str) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[key], row[order])):
        assert row[order] == sum(piece["length"] for piece in groups[row[key]])
        groups[row[key]].append(row)
    return groups


def tokens_by_source(pieces: list[dict]) -> Counter:
    return sum(
        (Counter({piece["source"]: piece["length"]}) for piece in pieces), Counter()
    )


def test_wordwise_encoding_matches_full_text_encoding(byte_level, word_level):
    rng = np.random.default_rng(0)
    samples = (
        rng.integers(len(EDGE_CASE_FRAGMENTS), size=rng.integers(12))
        for _ in range(8000)
    )
    texts = ["".join(EDGE_CASE_FRAGMENTS[i] for i in indices) for indices in samples]
    for vocabulary in (byte_level, word_level):
        assert vocabulary.encoder.wordwise
        for batch in (texts[:4000], texts, [""], []):
            vocabulary.assert_encodes(batch)


def test_wordwise_encoding_handles_european_alphabets(byte_level, word_level):
    letters = [chr(codepoint) for codepoint in range(0x500) if chr(codepoint).isalpha()]
    texts = [f"{a} {a}{b} x{a} {b}{a}e's\n{b}" for a, b in pairwise(letters)]
    for vocabulary in (byte_level, word_level):
        vocabulary.assert_encodes(texts)


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Replace("a b", "c")
    tokenizer.save(str(tmp_path / "other.json"))
    Vocabulary(spark, str(tmp_path / "other.json"), 70_000).assert_encodes(
        ["a b a b", "", "a"]
    )


def test_packing_fills_sequences_and_preserves_tokens_and_source_mix(
    docs, texts, byte_level
):
    pieces = pack_mixture(docs, byte_level.encoder).toArrow().to_pylist()
    by_doc = group_rows(pieces, "doc_id", "start")
    assert by_doc.keys() == texts.keys()
    for doc_id, doc_pieces in by_doc.items():
        ids = byte_level.ids(texts[doc_id])
        assert [
            token for piece in doc_pieces for token in unpack_token_ids(piece["ids"])
        ] == ids
        assert {(p["doc_tokens"], p["source"]) for p in doc_pieces} == {
            (len(ids), get_source(doc_id))
        }
        assert all(len(piece["ids"]) == 4 * piece["length"] > 0 for piece in doc_pieces)

    sequences = group_rows(pieces, "sequence_id", "offset")
    totals = tokens_by_source(pieces)
    assert list(sequences) == list(range(-(-totals.total() // 1024)))
    for counts in map(tokens_by_source, list(sequences.values())[:-1]):
        assert counts.total() == 1024
        assert all(
            abs(counts[name] - 1024 * totals[name] / totals.total()) < 5
            for name in totals
        )


def test_packing_follows_weights_until_source_is_exhausted(
    spark, byte_level, large_corpus_routes
):
    docs = make_documents_df(spark, [(n, generate_text(n, 40)) for n in range(100)])
    weights = {"web": 0.2, "books": 0.79, "absent": 5, None: 0.01}
    pieces_df = pack_mixture(docs, byte_level.encoder, 50, weights)
    rows = pieces_df.toArrow().to_pylist()
    sequences = group_rows(rows, "sequence_id", "offset")
    early_counts = tokens_by_source(
        [piece for seq_id in range(40) for piece in sequences[seq_id]]
    )
    assert [early_counts["books"], early_counts["web"]] == pytest.approx(
        [1580, 400], abs=2
    )
    assert all(
        tokens_by_source(sequences[n]).total() == 50 for n in range(len(sequences) - 1)
    )

    repacked_df = pack_mixture(docs.repartition(5), byte_level.encoder, 50, weights)
    assert (
        group_rows(repacked_df.toArrow().to_pylist(), "sequence_id", "offset")
        == sequences
    )
    for row in assemble_sequences(pieces_df, 50, pad_id=9).collect():
        ids = [
            token
            for piece in sequences[row.sequence_id]
            for token in unpack_token_ids(piece["ids"])
        ]
        assert unpack_token_ids(row.ids) == ids + [9] * (50 - len(ids)) * (
            len(ids).bit_count() > 1
        )


@given(
    st.lists(st.tuples(st.integers(0, 40), st.floats(0.05, 1)), min_size=1, max_size=4)
)
def test_schedule_matches_sequential_deficit_round_robin(queues):
    schedule = DeficitRoundRobin.of(*zip(*queues), window=6)
    sent = [0] * len(queues)
    deficits = [0] * len(queues)
    order = []
    while len(order) < schedule.sizes.sum():
        for queue, (size, quantum) in enumerate(zip(schedule.sizes, schedule.quanta)):
            credit, deficits[queue] = divmod(deficits[queue] + quantum, 1 << 16)
            order += [
                (queue, n) for n in range(sent[queue], min(size, sent[queue] + credit))
            ]
            sent[queue] += credit
    positions = schedule.place_of(*np.array(order, int).reshape(-1, 2).T)
    assert positions.tolist() == list(range(len(order)))


def test_token_files_support_full_and_range_reads(
    spark, docs, texts, word_level, tmp_path
):
    path = str(tmp_path / "tokens")
    write_token_files(docs, word_level.encoder, path, shard_tokens=20_000)
    encoded = [word_level.ids(text) for text in texts.values()]
    expected = {
        doc_id: {
            "start": start,
            "n_tokens": len(ids),
            "ids": np.array(ids, "<u4").tobytes(),
        }
        for doc_id, ids, start in zip(
            texts, encoded, accumulate(map(len, encoded), initial=0)
        )
    }
    assert collect_by_id(read_token_files(spark, path)) == expected
    expected_range = {
        doc_id: row for doc_id, row in expected.items() if 100 <= doc_id <= 130
    }
    assert collect_by_id(read_token_files(spark, path, 100, 130)) == expected_range
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert stored_bytes < sum(map(len, encoded))


def test_empty_corpus_produces_no_pieces_or_shards(
    spark, no_docs, byte_level, tmp_path
):
    assert pack_mixture(no_docs, byte_level.encoder).collect() == []
    write_token_files(no_docs, byte_level.encoder, str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 20))),
    st.data(),
)
def test_grammar_decodes_any_range_and_leaves_no_repeated_pairs(phrases, data):
    ids = [token for phrase, repeats in phrases for token in phrase * repeats]
    grammar = Grammar.of(np.array(ids, np.uint16), min_uses=2)
    start, stop = (data.draw(st.integers(0, len(ids) + 1)) for _ in range(2))
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]
    compressed = "".join(map(chr, grammar.sequence))
    assert all(compressed.count(a + b) == 1 for a, b in pairwise(compressed))
