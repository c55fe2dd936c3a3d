"""Anchor selection by winnowing (Schleimer, Wilkerson and Aiken, 2003) and window matching.

Each fixed-length window selects its minimum-hash seed (a shorter substring) as its anchor.
Identical windows select identical seeds at the same offset, and adjacent windows usually share an
anchor, so a small set of anchors covers all windows without missing any duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    group_by_key,
    mix64,
    ranges,
    run_offsets,
)
from tickloom.llm.corpus import (
    Batches,
    sort_deterministically,
    map_batches,
    save,
    iter_text_blocks,
)
from tickloom.llm.parcels import BucketShuffle, coalesce_arrays
from tickloom.llm.texts import Texts

_OCCURRENCE_DTYPE = np.dtype(
    [("bucket", "u4"), ("fingerprint", "u4"), ("doc_id", "i8"), ("ordinal", "u4")]
)
_KNOWN_DUPLICATE = 0


class Anchors(NamedTuple):
    """The anchors of a block of texts. Positions are symbol offsets from the start of the block."""

    text: np.ndarray
    ordinal: np.ndarray
    """Index of the anchor within its text."""
    position: np.ndarray
    lead: np.ndarray
    """Distance from the seed's start back to the start of the first window that selected it."""
    tail: np.ndarray
    """Distance from the seed's start to the end of the last window that selected it."""
    hash: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Anchors:
        return Anchors(*(field[indices] for field in self))

    def marked(self, bitmaps: pa.Array) -> Anchors:
        """Return the anchors whose bit is set in their text's bitmap."""
        bitmaps = Texts.of(bitmaps)
        in_range = self.take(self.ordinal < 8 * bitmaps.sizes[self.text])
        bits = np.unpackbits(bitmaps.data).view(bool)
        return in_range.take(bits[8 * bitmaps.bounds[in_range.text] + in_range.ordinal])


def seed_hashes(values: np.ndarray, offsets: Iterable[int], count: int) -> np.ndarray:
    """Hash the values at the given offsets from each of ``count`` positions."""
    hashes = np.zeros(count, np.uint64)
    for offset in offsets:
        shifted = values[offset : offset + count]
        hashes[: len(shifted)] += shifted
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
    return hashes


def winnow(hashes: np.ndarray, bounds: np.ndarray, seed: int, length: int) -> Anchors:
    """Select anchors for all windows of size ``length``, given the seed hash at each position."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    span, seeds_per_window = 1, length - seed + 1
    while span < seeds_per_window:
        step = min(span, seeds_per_window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step

    runs = run_offsets(minima)
    position = (minima[runs[:-1]] & 0xFFFFFFFF).view(np.int64)
    text_idx = np.searchsorted(bounds, position, "right") - 1
    lead = position - np.maximum(runs[:-1], bounds[text_idx])
    tail = np.minimum(runs[1:] - 1 + length, bounds[text_idx + 1]) - position
    valid_idx = np.flatnonzero(lead + tail >= length)
    text_idx = text_idx[valid_idx]
    position = position[valid_idx]
    ordinal = ranges(0, np.bincount(text_idx))
    return Anchors(
        text_idx, ordinal, position, lead[valid_idx], tail[valid_idx], hashes[position]
    )


class SharedAnchors(NamedTuple):
    """Anchors whose seed may occur elsewhere. False positives are possible, false negatives not."""

    marks: DataFrame
    """``doc_id`` and the bitmap of its ``shared`` anchors, for documents that have any."""
    count: int

    @classmethod
    def find(
        cls,
        docs: DataFrame,
        extract_anchors: Callable[[Texts], Anchors],
        num_tasks: int,
    ) -> SharedAnchors:
        """Join the documents on their anchor fingerprints without shuffling any text."""
        shuffle = BucketShuffle(_OCCURRENCE_DTYPE, num_tasks)

        def route_duplicates_by_doc(occurrences: np.ndarray) -> np.ndarray:
            occurrences["bucket"] = shuffle.bucket_of(occurrences["doc_id"])
            occurrences["fingerprint"] = _KNOWN_DUPLICATE
            return occurrences

        def iter_occurrences(batches: Batches) -> Iterator[np.ndarray]:
            for block, texts in iter_text_blocks(batches):
                anchors = extract_anchors(texts)
                yield shuffle.records(
                    bucket=shuffle.bucket_of(anchors.hash),
                    fingerprint=mix64(anchors.hash),
                    doc_id=block["doc_id"].to_numpy()[anchors.text],
                    ordinal=anchors.ordinal,
                )

        def fingerprint_anchors(batches: Batches) -> Iterator[np.ndarray]:
            # Deduplicate map-side so even a frequent seed is sent for matching once per chunk.
            for chunk in coalesce_arrays(iter_occurrences(batches)):
                order, bounds = group_by_key(
                    chunk["bucket"].astype(np.int64) << 32 | chunk["fingerprint"]
                )
                sizes = np.diff(bounds)
                yield chunk.take(np.sort(order[bounds[:-1]]))
                yield route_duplicates_by_doc(
                    chunk.take(np.sort(order[np.repeat(sizes > 1, sizes)]))
                )

        def match_fingerprints(batches: Batches) -> Iterator[np.ndarray]:
            occurrences = shuffle.receive(batches)
            order, bounds = group_by_key(occurrences["fingerprint"])
            sizes = np.diff(bounds)
            is_shared = occurrences["fingerprint"] == _KNOWN_DUPLICATE
            is_shared[order[np.repeat(sizes > 1, sizes)]] = True
            yield route_duplicates_by_doc(occurrences.compress(is_shared))

        def build_bitmaps(batches: Batches):
            occurrences = shuffle.receive(batches)
            doc_ids, doc_idx = np.unique(occurrences["doc_id"], return_inverse=True)
            sizes = np.zeros(len(doc_ids), np.uint32)
            np.maximum.at(sizes, doc_idx, occurrences["ordinal"] // 8 + 1)
            bounds = sizes_to_offsets(sizes)
            bits = np.zeros(8 * bounds[-1], bool)
            bits[8 * bounds[doc_idx] + occurrences["ordinal"]] = True
            bitmaps = np.packbits(bits)
            counts = np.diff(sizes_to_offsets(np.bitwise_count(bitmaps))[bounds])
            yield doc_ids, Texts(bitmaps.tobytes(), bounds).to_arrow(), counts

        fingerprints = shuffle.send(sort_deterministically(docs), fingerprint_anchors)
        matched = shuffle.send(fingerprints, match_fingerprints)
        doc_bitmaps = map_batches(
            matched, build_bitmaps, "doc_id long, shared binary, count long"
        )
        doc_bitmaps = save(doc_bitmaps, "shared-anchors")
        return cls(
            doc_bitmaps.drop("count"), doc_bitmaps.agg(F.sum("count")).first()[0] or 0
        )

    def with_texts(self, docs: DataFrame) -> DataFrame:
        """Return the documents that have shared anchors, joined with their bitmaps."""
        return docs.join(self.marks, "doc_id")


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """View each matrix row as a byte string so entire rows can be compared and sorted."""
    return (
        np.ascontiguousarray(matrix)
        .view(f"S{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )


def group_equal_windows(
    before: np.ndarray, after: np.ndarray, lead: np.ndarray, tail: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Extend anchor matches in both directions and group identical windows.

    ``after`` holds one window of symbols per anchor, starting at the seed; its rows must be sorted.
    ``before`` holds the symbols preceding the seed, nearest first. In sorted order, the longest
    common prefix (LCP) of two rows is the minimum LCP of the adjacent pairs between them, so only
    adjacent rows need to be compared.

    For each possible offset of the seed within a window, yields the indices of the anchors that
    have such a window and their group boundaries.
    """
    count, length = after.shape
    left_order = np.argsort(as_byte_strings(before), kind="stable")
    left_rank = np.empty(count, np.intp)
    left_rank[left_order] = np.arange(count)
    left_lcp = _common_prefix_lengths(before[left_order])
    right_lcp = _common_prefix_lengths(after)
    for offset in range(int(lead.max(initial=0)) + 1):
        anchor_idx = np.flatnonzero((lead >= offset) & (tail >= length - offset))
        left_group = np.cumsum(left_lcp < offset)[left_rank[anchor_idx]]
        right_group = np.cumsum(right_lcp < length - offset)[anchor_idx]
        order, bounds = group_by_key(right_group * (count + 1) + left_group)
        yield offset, anchor_idx[order], bounds


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's common prefix with the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)
