import hashlib
import re
from collections import defaultdict

import numpy as np

from tests.llm.made_up import AMBIGUOUS_ID, collect_by_id, generate_text
from tickloom.llm.corpus import deduplicate_by_id
from tickloom.llm.exact_dedup import find_chunk_starts, find_exact_duplicates
from tickloom.llm.texts import Texts


def reference_exact_duplicates(texts: dict[int, str]) -> dict[int, dict]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub("[ \t-\r]", "", text)].append((-len(text), doc_id))
    return {
        doc_id: {
            "keep_id": min(members)[1],
            "group_size": len(members),
            "kept": doc_id == min(members)[1],
            "text_sha256": hashlib.sha256(normalized_text.encode()).hexdigest(),
        }
        for normalized_text, members in groups.items()
        for _, doc_id in members
    }


def split_into_chunks(*texts: bytes) -> list[bytes]:
    batch = Texts.join(list(texts))
    return list(
        Texts(batch.raw, np.append(find_chunk_starts(batch, 256), len(batch.raw)))
    )


def test_duplicate_groups_match_full_text_comparison(docs, texts):
    assert collect_by_id(find_exact_duplicates(docs)) == reference_exact_duplicates(
        texts
    )


def test_resolves_chunk_hash_collisions(docs, texts, large_corpus_routes):
    assert collect_by_id(
        find_exact_duplicates(docs, chunk_bytes=128, hash_bits=2)
    ) == reference_exact_duplicates(texts)


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text("chunks", 5000).encode()
    before = split_into_chunks(text)
    after = split_into_chunks(text[:9000] + b"inserted" + text[9000:])
    assert len(before) > 50 and len(set(after) - set(before)) <= 2


def test_chunks_are_bounded_and_ignore_neighbouring_texts():
    texts = [generate_text(n, 150).encode() for n in range(40)] + [b"z" * 9000]
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]
    assert max(map(len, split_into_chunks(*texts))) == 8 * 256


def test_deduplicate_by_id_keeps_one_row_per_id_and_all_columns(docs, texts):
    deduped_df = deduplicate_by_id(docs)
    assert deduped_df.columns == docs.columns
    assert (
        collect_by_id(deduped_df).keys() == texts.keys()
        and collect_by_id(deduped_df)[AMBIGUOUS_ID]["text"] == "later"
    )
