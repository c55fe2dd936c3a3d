"""Pack documents into fixed-length training sequences with a target mixture of sources.

Each source has a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
each cycle a queue is credited its quantum (its share of one window), emits as many whole tokens as
its credit allows, and carries the remainder over as its deficit. The resulting token stream is
split into sequences.

After ``c`` cycles a queue has emitted ``floor(c * quantum)`` tokens, capped at its size. Each task
can therefore compute the deficits at any cycle independently, and all tasks agree on one global
schedule.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import sizes_to_offsets, parent_indices, ranges
from tickloom.llm.corpus import (
    Batches,
    map_batches,
    save,
    compute_task_count,
    iter_text_blocks,
    deduplicate_by_id,
)
from tickloom.llm.texts import Texts, text_slices
from tickloom.llm.tokenizing import TOKENIZE_BYTES, Encoder
from tickloom.operators.joins import join_lookup

PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)

# Deficits use fixed-point arithmetic so that every task computes identical values.
_UNITS_PER_TOKEN = 1 << 16
_TOKENS_PER_BUCKET = 16 << 20


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A deficit round-robin schedule over queues of known sizes."""

    sizes: np.ndarray
    """Number of tokens in each queue."""
    quanta: np.ndarray
    """Credit added to each queue per cycle, in fixed-point units."""

    @classmethod
    def of(
        cls, sizes: list[int], weights: list[float], window: int
    ) -> DeficitRoundRobin:
        total_weight = sum(weights) or 1
        quanta = [
            max(1, math.ceil(w / total_weight * window * _UNITS_PER_TOKEN))
            for w in weights
        ]
        return cls(np.array(sizes, np.int64), np.array(quanta, np.int64))

    def cycle_of(self, queues: np.ndarray | int, offsets: np.ndarray) -> np.ndarray:
        """Return the cycle in which each queue emits the token at the given offset."""
        return ((offsets + 1) * _UNITS_PER_TOKEN - 1) // self.quanta[queues]

    def sent(self, queues: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue emits before the given cycle."""
        sizes = self.sizes[queues]
        cycles = np.minimum(cycles, self.cycle_of(queues, sizes - 1) + 1)
        return np.minimum(cycles * self.quanta[queues] // _UNITS_PER_TOKEN, sizes)

    def place_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map token offsets within queues to positions in the global token stream."""
        cycles = self.cycle_of(queues, offsets)
        positions = offsets.copy()
        for other in range(len(self.sizes)):
            positions += self.sent(other, cycles + (other < queues)) * (other != queues)
        return positions


def pack_mixture(
    docs: DataFrame,
    encoder: Encoder,
    window: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece a sequence and offset.

    Returns rows of ``PIECES_SCHEMA``, with ``ids`` as little-endian 32-bit integers. Every token is
    in exactly one piece, and every sequence except the last has exactly ``window`` tokens.

    ``weights`` gives the target proportions by ``source``. Unlisted and null sources share a
    default queue, weighted by the ``None`` key if present and in proportion to its size otherwise.
    When a queue is exhausted, the others take over its share. Without ``weights``, the
    ``max_queues`` largest sources each get a queue, and every sequence follows the source
    distribution of the corpus.

    Each queue is ordered by a hash of ``doc_id``, so the result does not depend on partitioning. A
    null or empty text yields only the end-of-text token, and a long text spans multiple sequences.
    Rows are deduplicated by id, and rows with a null id are dropped.
    """
    if weights is not None and not all(
        0 < weight < math.inf for weight in weights.values()
    ):
        raise ValueError("every weight must be positive, because every token is packed")
    tokens = save(_tokenize(docs, encoder), "tokens")
    sources = (
        _get_largest_sources(tokens, max_queues) if weights is None else [*weights]
    )
    sources = sorted(source for source in sources if source is not None)
    source_idx = F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
    tokens = tokens.withColumn("queue", F.coalesce(source_idx, F.lit(0)))

    totals = dict(tokens.groupBy("queue").agg(F.sum("doc_tokens")).collect())
    sizes = [totals.get(queue, 0) for queue in range(len(sources) + 1)]
    schedule = DeficitRoundRobin.of(
        sizes, _compute_queue_weights(sizes, sources, weights), window
    )
    dtype = encoder.dtype

    def build_pieces(batches: Batches):
        for batch in batches:
            for rows in text_slices(batch["ids"]):
                block = batch[rows]
                queues, offsets, counts = (
                    block[name].to_numpy() for name in ("queue", "ahead", "doc_tokens")
                )
                doc_idx, start, length, position = _split_into_pieces(
                    schedule, queues, offsets, counts, window
                )
                ids = np.frombuffer(Texts.of(block["ids"]).raw, dtype).astype("<u4")
                yield (
                    block["doc_id"].take(doc_idx),
                    block["source"].take(doc_idx),
                    start,
                    length,
                    counts[doc_idx],
                    *np.divmod(position, window),
                    Texts(ids.tobytes(), sizes_to_offsets(4 * length)).to_arrow(),
                )

    return map_batches(
        _add_queue_offsets(tokens, sum(sizes)), build_pieces, PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and piece locations.

    A sequence is padded to ``window``, unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .withColumn(
            "ids", F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little")))
        )
        .withColumn(
            "pieces", F.transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )


def _tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    def tokenize(batches: Batches):
        for block, texts in iter_text_blocks(batches, TOKENIZE_BYTES):
            ids, bounds = encoder.encode(texts)
            packed = Texts(ids.tobytes(), bounds * ids.itemsize).to_arrow()
            yield block["doc_id"], block["source"], np.diff(bounds), packed

    projected = docs.selectExpr(
        "bigint(doc_id) doc_id", "string(text) text", "string(source) source"
    )
    schema = "doc_id long, source string, doc_tokens long, ids binary"
    return map_batches(deduplicate_by_id(projected), tokenize, schema)


def _get_largest_sources(tokens: DataFrame, limit: int) -> list[str]:
    sizes = (
        tokens.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
    )
    return [row.source for row in sizes.orderBy(F.desc("size"), "source").take(limit)]


def _compute_queue_weights(
    sizes: list[int], sources: list[str], weights: Mapping[str | None, float] | None
) -> list[float]:
    if weights is None or not sum(sizes[1:]):
        return sizes
    source_weights = [
        weights[source] if size else 0 for source, size in zip(sources, sizes[1:])
    ]
    default_weight = weights.get(None, sum(source_weights) * sizes[0] / sum(sizes[1:]))
    return [default_weight if sizes[0] else 0, *source_weights]


def _add_queue_offsets(tokens: DataFrame, total_tokens: int) -> DataFrame:
    """Add the ``ahead`` column: each document's token offset within its queue.

    The prefix sum is bucketed by the leading hash bits, so no task has to process a whole queue.
    """

    def exclusive_sum(spec: Window) -> Column:
        return (
            F.sum("doc_tokens").over(spec.rowsBetween(Window.unboundedPreceding, 0))
            - doc_tokens
        )

    doc_tokens = F.col("doc_tokens")
    doc_hash = F.xxhash64("doc_id")
    bucket_bits = (
        4 * compute_task_count(tokens, total_tokens, _TOKENS_PER_BUCKET)
    ).bit_length()
    tokens = tokens.withColumn("stretch", F.shiftright(doc_hash, 64 - bucket_bits))
    bucket_offsets = (
        tokens.groupBy("queue", "stretch")
        .agg(F.sum(doc_tokens).alias("doc_tokens"))
        .withColumn(
            "base", exclusive_sum(Window.partitionBy("queue").orderBy("stretch"))
        )
        .drop("doc_tokens")
    )
    local_offset = exclusive_sum(
        Window.partitionBy("queue", "stretch").orderBy(doc_hash, "doc_id")
    )
    queue_offset = (F.col("base") + local_offset).alias("ahead")
    joined = join_lookup(tokens, bucket_offsets, ["queue", "stretch"])
    return joined.select("doc_id", "source", "queue", "doc_tokens", "ids", queue_offset)


def _split_into_pieces(
    schedule: DeficitRoundRobin,
    queues: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    window: int,
) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, offset in the document, length and global position."""
    first_cycle = schedule.cycle_of(queues, offsets)
    n_turns = np.minimum(
        schedule.cycle_of(queues, offsets + counts - 1) - first_cycle + 1, counts
    )
    doc_idx = parent_indices(n_turns)
    turn = ranges(0, n_turns)
    # A queue with a quantum below one token skips some cycles and emits one token at a time.
    start = np.maximum(
        schedule.sent(queues[doc_idx], first_cycle[doc_idx] + turn) - offsets[doc_idx],
        turn,
    )
    position = schedule.place_of(queues[doc_idx], offsets[doc_idx] + start)

    # Merge consecutive turns into one run when no other queue emits between them.
    is_run_start = (turn == 0) | (np.diff(position - start, prepend=0) != 0)
    doc_idx = doc_idx[is_run_start]
    start = start[is_run_start]
    position = position[is_run_start]
    doc_bounds = sizes_to_offsets(counts)
    length = np.diff(doc_bounds[doc_idx] + start, append=doc_bounds[-1])

    n_windows = (position + length - 1) // window - position // window + 1
    run_idx = parent_indices(n_windows)
    window_start = ranges(position // window, n_windows) * window
    begin = np.maximum(window_start, position[run_idx])
    end = np.minimum(window_start + window, (position + length)[run_idx])
    return (
        doc_idx[run_idx],
        start[run_idx] + begin - position[run_idx],
        end - begin,
        begin,
    )
