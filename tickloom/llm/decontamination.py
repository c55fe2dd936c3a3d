"""Detect and remove benchmark contamination in training documents.

The benchmark items are indexed in a word-level suffix automaton. Streaming a document through it
gives, at each word, the longest match with any item that ends at that word. Matching runs
map-side, so the documents are not shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.corpus import (
    Batches,
    select_id_and_text,
    map_batches,
    iter_text_blocks,
    count_text_bytes,
    text_score,
    deduplicate_by_id,
    anti_join_ids,
)
from tickloom.llm.spans import SPANS_TYPE, Spans
from tickloom.llm.suffix_automaton import ROOT, SuffixAutomaton
from tickloom.llm.texts import NOT_ALPHANUMERIC, Texts, Words

_MATCHES_SCHEMA = (
    f"doc_id long, spans {SPANS_TYPE}, item_ids array<string>, longest_match long"
)
_RESULT_SCHEMA = f"{_MATCHES_SCHEMA}, n_words long, n_hit long, clean_text string"

_MAX_INDEX_BYTES = 2 << 20


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_index_bytes: int = _MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove spans that match at least ``min_words`` words, or ``min_coverage``, of an item.

    ``items`` has columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters; only A to Z are lowercased. Returns one row per document with the matched
    ``spans`` as word offsets, the sorted ``item_ids`` as strings, the ``longest_match`` with a
    single item in words, ``n_words``, ``n_hit``, the ``clean_text`` with the spans removed, and a
    ``contaminated`` flag.

    Null or empty texts and items have no words. Items with a null id are matched but not listed,
    and duplicate items count once. Documents are deduplicated by ``doc_id``, and rows with a null
    ``doc_id`` are dropped.

    Each automaton indexes about ``max_index_bytes`` of items and is sent to every task. Larger item
    sets are sharded across several automata, with one pass per shard and the same result.
    """
    indexes = _iter_indexes(items, min_words, min_coverage, max_index_bytes)
    index, docs = next(indexes), select_id_and_text(docs)
    docs = _join_previous_matches(
        docs, [_find_item_matches(docs, shard) for shard in indexes]
    )

    def remove_matches(batches: Batches):
        for block, texts in iter_text_blocks(batches):
            words = _split_words(texts)
            spans, item_ids, longest = index.match(words)
            spans = Spans(*np.hstack([spans, Spans.of(block["spans"])])).merged()
            for matched_ids, previous_ids in zip(
                item_ids, block["item_ids"].to_pylist()
            ):
                matched_ids.update(previous_ids or ())
            starts, stops = texts.word_edges(NOT_ALPHANUMERIC)
            first = words.bounds[spans.text]
            base = texts.bounds[spans.text]
            byte_ranges = (
                starts[first + spans.start] - base,
                stops[first + spans.stop - 1] - base,
            )
            yield (
                block["doc_id"],
                spans.to_arrow(len(texts)),
                [sorted(matched_ids) for matched_ids in item_ids],
                np.maximum(longest, block["longest_match"].fill_null(0).to_numpy()),
                words.counts,
                spans.covered(len(texts)),
                Spans(spans.text, *byte_ranges).cut_from(texts).to_arrow(),
            )

    return map_batches(docs, remove_matches, _RESULT_SCHEMA).withColumn(
        "contaminated", F.col("n_hit") > 0
    )


def select_uncontaminated(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_index_bytes: int = _MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the documents that ``decontaminate`` would leave unchanged, with all their columns.

    If the items fit in one automaton, this is a filter on the scan: the texts are read once and
    are not shuffled, regardless of how many documents are dropped.
    """
    indexes = _iter_indexes(items, min_words, min_coverage, max_index_bytes)
    index = next(indexes)
    docs = deduplicate_by_id(docs)
    texts = docs.selectExpr("bigint(doc_id) doc_id", "string(text) text")
    if match_dfs := [_find_item_matches(texts, shard) for shard in indexes]:
        docs = anti_join_ids(docs, reduce(DataFrame.union, match_dfs))
    return docs.where(text_score(index.words_hit, F.col("text")) == 0)


class ItemIndex:
    """A suffix automaton over benchmark items, with the item n-grams that end at each state."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float) -> None:
        words = _split_words(Texts.of(items["text"].combine_chunks()))
        self._vocabulary = pc.unique(words.spaced.to_arrow())
        tokens = self._tokens(words)
        sequences = [part.tolist() for part in np.split(tokens, words.bounds[1:-1])]
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._pairs = pa.array(np.unique(self._pairs_of(tokens)))

        # Width of the shortest n-gram containing each token. Out-of-vocabulary words are in none.
        self._narrowest = np.full(len(self._vocabulary) + 1, np.iinfo(np.int64).max)
        by_state = defaultdict(lambda: defaultdict(set))
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            width = min(
                min_words, max(1, math.ceil(round(min_coverage * len(sequence), 9)))
            )
            self._narrowest[sequence] = np.minimum(self._narrowest[sequence], width)
            for state in automaton.windows(sequence, width):
                by_state[state][width].add(item_id)

        self._windows = [()] * len(automaton.length)
        for state in sorted(
            range(ROOT + 1, len(self._windows)), key=automaton.length.__getitem__
        ):
            ngrams = (
                (n, frozenset(ids - {None}))
                for n, ids in by_state.get(state, {}).items()
            )
            self._windows[state] = (*self._windows[automaton.link[state]], *ngrams)

    def match(self, words: Words) -> tuple[Spans, list[set[str]], list[int]]:
        """Return the matched word spans, plus each text's item ids and longest match length."""
        tokens, spans = self._tokens(words), []
        item_id_sets = [set() for _ in words.counts]
        longest = [0] * len(words.counts)
        for text_idx, start, stop in self._promising_runs(tokens, words.bounds):
            steps = self._automaton.walk(tokens[start:stop].tolist())
            for end, (state, match_len) in enumerate(
                steps, start - int(words.bounds[text_idx]) + 1
            ):
                for width, item_ids in self._windows[state]:
                    if width <= match_len:
                        spans.append((text_idx, end - width, end))
                        item_id_sets[text_idx].add(item_ids)
                        longest[text_idx] = max(longest[text_idx], match_len)
        spans = Spans(*np.array(spans, np.int64).reshape(-1, 3).T).merged()
        return spans, [set().union(*sets) for sets in item_id_sets], longest

    def words_hit(self, texts: Texts) -> np.ndarray:
        spans, _, _ = self.match(_split_words(texts))
        return spans.covered(len(texts))

    def _promising_runs(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield candidate token ranges as ``[text index, start, stop]``.

        A match cannot contain a bigram that is absent from every item, so texts are split at those
        bigrams and ranges too short to match are skipped.
        """
        if not len(tokens):
            return
        breaks = np.ones(len(tokens) + 1, bool)
        breaks[1:-1] = ~pc.is_in(self._pairs_of(tokens), self._pairs).to_numpy(
            zero_copy_only=False
        )
        breaks[bounds] = True
        offsets = np.flatnonzero(breaks)
        long_enough = np.diff(offsets) >= np.minimum.reduceat(
            self._narrowest[tokens], offsets[:-1]
        )
        starts = offsets[:-1][long_enough]
        stops = offsets[1:][long_enough]
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        yield from np.stack([text_idx, starts, stops], axis=1).tolist()

    def _tokens(self, words: Words) -> np.ndarray:
        token_ids = pc.index_in(words.spaced.to_arrow(), self._vocabulary)
        return token_ids.fill_null(len(self._vocabulary)).to_numpy().astype(np.int64)

    def _pairs_of(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1] * (len(self._vocabulary) + 1) + tokens[1:]


def _iter_indexes(
    items: DataFrame, min_words: int, min_coverage: float, max_bytes: int
) -> Iterator[ItemIndex]:
    """Lazily build one index per shard of about ``max_bytes`` of items. Yields at least one."""
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError("a match takes at least one word and at most a whole item")
    items = items.selectExpr("string(item_id) item_id", "string(text) text").distinct()
    n_shards = max(1, -(-count_text_bytes(items) // max_bytes))
    for shard in range(n_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        yield ItemIndex(shard_items.toArrow(), min_words, min_coverage)


def _split_words(texts: Texts) -> Words:
    return texts.lower().words(NOT_ALPHANUMERIC)


def _find_item_matches(docs: DataFrame, index: ItemIndex) -> DataFrame:
    def find_matches(batches: Batches):
        for block, texts in iter_text_blocks(batches):
            spans, item_ids, longest = index.match(_split_words(texts))
            yield block["doc_id"], spans.to_arrow(len(texts)), [
                *map(list, item_ids)
            ], longest

    return map_batches(docs, find_matches, _MATCHES_SCHEMA).where(F.size("spans") > 0)


def _join_previous_matches(docs: DataFrame, match_dfs: list[DataFrame]) -> DataFrame:
    """Left-join the matches from earlier passes. Unmatched documents get nulls."""
    if not match_dfs:
        _, *fields = StructType.fromDDL(_MATCHES_SCHEMA)
        return docs.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in fields}
        )
    array_aggs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    longest = F.max("longest_match").alias("longest_match")
    matches = (
        reduce(DataFrame.union, match_dfs).groupBy("doc_id").agg(*array_aggs, longest)
    )
    return docs.join(matches, "doc_id", "left")
