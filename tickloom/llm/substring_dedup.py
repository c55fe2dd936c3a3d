"""Substring deduplication using seed-and-extend matching.

1. Join documents on the fingerprints of their winnowed anchors. Most anchors have no match.
2. Shuffle each shared anchor by seed, along with its context: the words of the windows that
   selected it. Each task then extends the matches left and right, word by word.
3. Merge fully matching windows into maximal duplicate spans for each document.

Seeds that are too frequent for one task are salted to avoid skew. Each salted partition emits one
copy of every distinct window, and a second pass compares those, keyed by the full window content.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import mix64, padded_rows
from tickloom.llm.corpus import (
    Batches,
    uniform_hash_of_id,
    select_id_and_text,
    sort_deterministically,
    map_batches,
    compute_task_count,
    iter_text_blocks,
    count_text_bytes,
)
from tickloom.llm.spans import SPANS_TYPE, Spans, with_spans
from tickloom.llm.texts import Texts, Words, block_slices
from tickloom.llm.winnowing import (
    Anchors,
    SharedAnchors,
    as_byte_strings,
    group_equal_windows,
    seed_hashes,
    winnow,
)

# Each row covers words ``start`` to ``stop`` of a document. A null context marks a confirmed
# duplicate.
_CANDIDATE_SCHEMA = "key long, doc_id long, start long, stop long, lead int, salted boolean, context binary"

_TEXT_BYTES_PER_TASK = 64 << 20
_ANCHORS_PER_TASK = 60_000
_SAMPLES_PER_TASK = 200
_SAMPLES_PER_SALT = 50


def remove_repeated_passages(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that occurs more than once.

    All occurrences are removed, including repeats within a document. Words are split on ASCII
    whitespace and compared exactly. For each document, returns ``n_words``, ``n_removed``, the
    maximal duplicate ``spans`` as word offsets, and ``kept_text``, the remaining words joined by
    single spaces.

    Null or empty text has no words, and no words are removed from texts shorter than ``min_words``.
    Rows with the same id count as one document, not as duplicates. Rows with a null id are dropped.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    docs = select_id_and_text(docs)
    matcher = _SubstringMatcher(min_words, seed=-(-min_words // 3))
    shared = SharedAnchors.find(
        docs,
        lambda texts: matcher.anchors(texts.words()),
        compute_task_count(docs, count_text_bytes(docs), _TEXT_BYTES_PER_TASK),
    )
    n_tasks = compute_task_count(docs, shared.count, _ANCHORS_PER_TASK)
    is_sampled = uniform_hash_of_id() * shared.count <= n_tasks * _SAMPLES_PER_TASK
    sample = shared.with_texts(docs.where(is_sampled))
    matcher = replace(
        matcher,
        salts=_compute_salt_counts(
            map_batches(sample, matcher.sow, _CANDIDATE_SCHEMA), n_tasks
        ),
    )

    candidates = map_batches(
        sort_deterministically(shared.with_texts(docs)), matcher.sow, _CANDIDATE_SCHEMA
    )
    extended = map_batches(
        candidates.repartition(n_tasks, "key"), matcher.extend, _CANDIDATE_SCHEMA
    )
    duplicates = map_batches(
        extended.repartition(n_tasks, "key"), matcher.extend, _CANDIDATE_SCHEMA
    )
    schema = f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string"
    return map_batches(with_spans(docs, duplicates), _cut_repeats, schema)


def _compute_salt_counts(sample: DataFrame, n_tasks: int) -> dict[int, int]:
    """Return the number of salt buckets for each hot seed key.

    Only the top ``2 * n_tasks`` seeds are considered, as any other fills less than half a task.
    """
    counts = sample.dropna(subset="context").groupBy("key").count()
    hot_keys = counts.where(F.col("count") > _SAMPLES_PER_SALT).orderBy(F.desc("count"))
    rows = hot_keys.take(2 * n_tasks)
    return {key: -(-count // _SAMPLES_PER_SALT) for key, count in rows}


@dataclass(frozen=True)
class _SubstringMatcher:
    """Executor-side matching for windows of ``length`` words and seeds of ``seed`` words."""

    length: int
    seed: int
    salts: dict[int, int] = field(default_factory=dict)

    def anchors(self, words: Words) -> Anchors:
        hashes = seed_hashes(words.spaced.hashes(), range(self.seed), len(words.spaced))
        return winnow(hashes, words.bounds, self.seed, self.length)

    def sow(self, batches: Batches) -> Iterator[Sequence]:
        """Generate match candidates for all shared anchors."""
        for block, texts in iter_text_blocks(batches):
            words = texts.words()
            anchors = self.anchors(words).marked(block["shared"])
            for chunk in block_slices(anchors.lead + anchors.tail, 1 << 20):
                yield from self._candidates(
                    block["doc_id"].to_numpy(), words, anchors.take(chunk)
                )

    def _candidates(
        self, doc_ids: np.ndarray, words: Words, anchors: Anchors
    ) -> Iterator[Sequence]:
        start = anchors.position - anchors.lead
        stop = anchors.position + anchors.tail
        contexts = Texts.join(words.phrases(start, stop)).to_arrow().dictionary_encode()
        context_ids = contexts.indices.to_numpy()
        _, first_idx, counts = np.unique(
            context_ids, return_index=True, return_counts=True
        )
        text_offsets = words.bounds[anchors.text]
        spans = np.stack(
            [doc_ids[anchors.text], start - text_offsets, stop - text_offsets]
        )
        # Identical contexts are confirmed duplicates, so only one of each needs further matching.
        yield _build_confirmed_candidates(Spans(*spans[:, counts[context_ids] > 1]))

        keys, (doc_id, start, stop) = (
            anchors.hash[first_idx].view(np.int64),
            spans[:, first_idx],
        )
        n_salts = np.array([self.salts.get(key, 1) for key in keys.tolist()], np.uint64)
        keys += (mix64(mix64(doc_id) + start.astype(np.uint64)) % n_salts).view(
            np.int64
        )
        yield keys, doc_id, start, stop, anchors.lead[
            first_idx
        ], n_salts > 1, contexts.dictionary

    def extend(self, batches: Batches) -> Iterator[Sequence]:
        """Confirm matches within a partition and emit windows of salted seeds for the next pass."""
        if not (batches := list(batches)):
            return
        rows = pa.concat_batches(batches)
        confirmed = rows.filter(rows["context"].is_null())
        yield _build_confirmed_candidates(
            Spans(*(confirmed[name].to_numpy() for name in ("doc_id", "start", "stop")))
        )

        rows = rows.filter(rows["context"].is_valid())
        doc_id, start, lead, is_salted = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in ("doc_id", "start", "lead", "salted")
        )
        words = Words.of_phrases(rows["context"])
        word_ids = words.spaced.to_arrow().dictionary_encode().indices.to_numpy() + 1
        seed_pos = words.bounds[:-1] + lead
        tail = words.counts - lead
        after = padded_rows(word_ids, seed_pos, tail, self.length)
        before = padded_rows(
            word_ids[::-1], len(word_ids) - seed_pos, lead, self.length - self.seed
        )
        order = np.argsort(as_byte_strings(after), kind="stable")

        min_lookback = np.full(len(rows), self.length)
        max_lookback = np.full(len(rows), -1)
        sorted_contexts = before[order], after[order], lead[order], tail[order]
        for lookback, members, bounds in group_equal_windows(*sorted_contexts):
            members, sizes = order[members], np.diff(bounds)
            duplicates = members[np.repeat(sizes > 1, sizes)]
            min_lookback[duplicates], max_lookback[duplicates] = (
                np.minimum(min_lookback[duplicates], lookback),
                lookback,
            )

            representatives = members[bounds[:-1]]
            representatives = representatives[is_salted[representatives]]
            window_start = seed_pos[representatives] - lookback
            windows = Texts.join(
                words.phrases(window_start, window_start + self.length)
            )
            yield self._whole_windows(
                doc_id[representatives],
                (start + lead)[representatives] - lookback,
                windows,
            )

        # An anchor's windows all overlap, so its duplicate windows form a single span.
        spans = np.stack(
            [
                doc_id,
                start + lead - max_lookback,
                start + lead - min_lookback + self.length,
            ]
        )
        yield _build_confirmed_candidates(Spans(*spans[:, max_lookback >= 0]))

    def _whole_windows(
        self, doc_id: np.ndarray, start: np.ndarray, windows: Texts
    ) -> Sequence:
        keys = windows.hashes().view(np.int64)
        lead = np.zeros(len(windows), np.int32)
        return (
            keys,
            doc_id,
            start,
            start + self.length,
            lead,
            lead.astype(bool),
            windows.to_arrow(),
        )


def _build_confirmed_candidates(spans: Spans) -> Sequence:
    """Build candidate rows for confirmed duplicate spans, keyed by document id."""
    spans = spans.merged()
    return spans.text, *spans, *[pa.nulls(len(spans.text))] * 3


def _cut_repeats(batches: Batches) -> Iterator[Sequence]:
    for block, texts in iter_text_blocks(batches):
        words, spans = texts.words(), Spans.of(block["spans"]).merged()
        offsets, first_word = words.spaced.bounds, words.bounds[spans.text]
        byte_bounds = (
            offsets[first_word + pos] - offsets[first_word]
            for pos in (spans.start, spans.stop)
        )
        cleaned = Spans(spans.text, *byte_bounds).cut_from(
            Texts(words.spaced.raw, offsets[words.bounds])
        )
        cleaned = Texts.join([text[:-1] for text in cleaned]).to_arrow()
        n_texts = len(texts)
        yield block["doc_id"], words.counts, spans.covered(n_texts), spans.to_arrow(
            n_texts
        ), cleaned
