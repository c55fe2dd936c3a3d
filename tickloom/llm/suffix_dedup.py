"""Remove substrings that occur in an earlier document, using a distributed sparse suffix array.

A full suffix array would shuffle a whole window for every byte of text. This one indexes only the
suffixes that start at shared winnowed anchors, each with a few bytes of left context. Identical
windows have their anchors at the same offset, so these suffixes are enough for exact results.

1. Range-partition the suffixes by their leading bytes, using sampled boundaries. The sort key ends
   in a tie-breaker, so even identical suffixes are spread over as many buckets as they need.
2. Sort each bucket with multikey quicksort. The common prefixes of adjacent suffixes identify
   groups of identical windows. In each group, only the earliest document keeps its copies.
3. Where a range boundary splits suffixes with the same seed, compare the windows retained on each
   side across buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sliding_uint64,
    parent_indices,
    padded_rows,
    ranges,
)
from tickloom.llm.corpus import (
    Batches,
    uniform_hash_of_id,
    select_id_and_text,
    map_batches,
    save,
    compute_task_count,
    iter_text_blocks,
    count_text_bytes,
)
from tickloom.llm.parcels import BucketShuffle
from tickloom.llm.spans import SPANS_TYPE, Spans, with_spans
from tickloom.llm.texts import Texts, block_slices
from tickloom.llm.winnowing import (
    Anchors,
    SharedAnchors,
    as_byte_strings,
    group_equal_windows,
    seed_hashes,
    winnow,
)

_TEXT_BYTES_PER_SUFFIX = 64
_SAMPLES_PER_BUCKET = 64


def remove_earlier_seen(
    docs: DataFrame, min_bytes: int = 50, bucket_suffixes: int = 200_000
) -> DataFrame:
    """Remove every window of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Text is processed as UTF-8 bytes, and repeats confined to a single document are kept. For each
    document, returns ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept``
    bytes. ``kept`` is binary because a span boundary may fall inside a multi-byte character.

    Null or empty text has no bytes, and nothing is removed from texts shorter than ``min_bytes``.
    Rows with the same id count as one document, and rows with a null id are dropped. Each task
    sorts about ``bucket_suffixes`` suffixes and needs roughly 600 bytes of memory per suffix.
    """
    if min_bytes < 2:
        raise ValueError("a run has at least two bytes")
    docs = select_id_and_text(docs)
    suffixes = _Suffixes(min_bytes)
    n_tasks = compute_task_count(
        docs, count_text_bytes(docs), bucket_suffixes * _TEXT_BYTES_PER_SUFFIX
    )
    shared = SharedAnchors.find(docs, suffixes.anchors, n_tasks)
    n_buckets = compute_task_count(docs, shared.count, bucket_suffixes)
    suffix_array = _SuffixArray(
        suffixes, _sample_range_boundaries(docs, shared, suffixes, n_buckets)
    )

    partitioned = suffix_array.ranges.send(
        shared.with_texts(docs), suffix_array.deal_suffixes
    )
    candidates = suffix_array.verdicts.send(partitioned, suffix_array.sort_bucket)
    duplicates = map_batches(
        candidates, suffix_array.compare_across, "doc_id long, start long, stop long"
    )
    schema = (
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    )
    return map_batches(with_spans(docs, duplicates), _cut_spans, schema)


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each range is partitioned three ways around an eight-byte pivot, and rows equal to the pivot
    are then compared on the next eight bytes. All ranges at the same recursion depth are
    partitioned in one vectorised pass.
    """
    n_rows, width = rows.shape
    keys = (
        np.pad(rows, ((0, 0), (0, -width % 8)))
        .view(">u8")
        .T.astype(np.uint64, order="C")
    )
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [n_rows], [0]])
    while (unsorted := (sizes > 1) & (depths < len(keys))).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        members, bounds = order[ranges(starts, sizes)], sizes_to_offsets(sizes)
        values = keys.take(np.repeat(depths * n_rows, sizes) + members)
        pivots = np.repeat(values[bounds[:-1] + rng.integers(sizes)], sizes)
        partitions = [
            np.flatnonzero(op(values, pivots)) for op in (np.less, np.equal, np.greater)
        ]
        n_less, n_equal, n_greater = (
            np.diff(np.searchsorted(part, bounds)) for part in partitions
        )
        starts = np.concatenate([starts, starts + n_less, starts + n_less + n_equal])
        sizes = np.concatenate([n_less, n_equal, n_greater])
        depths = np.concatenate([depths, depths + 1, depths])
        order[ranges(starts, sizes)] = members[np.concatenate(partitions)]
    return order


class _Suffixes:
    """Extracts the suffixes at shared anchors, truncated to the windows that selected them."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.seed = min(24, length // 2)
        location_fields = [("bucket", "u4"), ("doc_id", "i8"), ("position", "i4")]
        context_fields = [
            ("before", "u1", (length - self.seed,)),
            ("after", "u1", (length,)),
        ]
        self.record = np.dtype(
            [*location_fields, ("lead", "i2"), ("tail", "i2"), *context_fields]
        )

    def anchors(self, texts: Texts) -> Anchors:
        if self.seed < 8:
            values, offsets = texts.data, range(self.seed)
        else:
            values = sliding_uint64(texts.data).copy()
            offsets = [*range(0, self.seed - 8, 8), self.seed - 8]
        hashes = seed_hashes(values, offsets, len(texts.raw))
        return winnow(hashes, texts.bounds, self.seed, self.length)

    def of(
        self, block: pa.RecordBatch, texts: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a block's suffix records in chunks, along with the text index of each record."""
        shared = self.anchors(texts).marked(block["shared"])
        data = texts.data
        max_lead = self.length - self.seed
        for chunk in block_slices(shared.tail, 1 << 22):
            text_idx, _, anchor_pos, lead, tail, _ = shared.take(chunk)
            records = np.zeros(len(anchor_pos), self.record)
            records["doc_id"] = block["doc_id"].to_numpy()[text_idx]
            records["position"] = anchor_pos - texts.bounds[text_idx]
            records["lead"], records["tail"] = lead, tail
            records["after"] = padded_rows(data, anchor_pos, tail, self.length)
            records["before"] = padded_rows(
                data[::-1], len(data) - anchor_pos, lead, max_lead
            )
            yield records, text_idx


def _hash_positions(records: np.ndarray) -> np.ndarray:
    return mix64(mix64(records["doc_id"]) + records["position"].astype(np.uint64))


def _build_sort_keys(records: np.ndarray) -> np.ndarray:
    tie_breakers = _hash_positions(records)[:, None].view(np.uint8)
    return as_byte_strings(np.hstack([records["after"], tie_breakers]))


def _sample_range_boundaries(
    docs: DataFrame, shared: SharedAnchors, suffixes: _Suffixes, n_buckets: int
) -> np.ndarray:
    """Return about ``n_buckets`` evenly spaced sort keys to use as range boundaries.

    Spark sorts the sample, and only the boundaries are collected to the driver. Every suffix is
    equally likely to be sampled: longer documents are more likely to be read but contribute a
    smaller fraction of their suffixes, so no document that could fill a bucket is missed.
    """
    sample_rate = min(1.0, n_buckets * _SAMPLES_PER_BUCKET / max(1, shared.count))
    doc_prob = F.least(
        F.lit(1), sample_rate * (1 + F.octet_length("text") / _SAMPLES_PER_BUCKET)
    )
    sampled_docs = docs.withColumn("chance", doc_prob).where(
        uniform_hash_of_id() <= F.col("chance")
    )

    def sample_suffixes(batches: Batches):
        for block, texts in iter_text_blocks(batches):
            for records, text_idx in suffixes.of(block, texts):
                is_sampled = (
                    _hash_positions(records) / 2.0**64
                    <= sample_rate / block["chance"].to_numpy()[text_idx]
                )
                yield [_build_sort_keys(records[is_sampled]).tolist()]

    sample = map_batches(shared.with_texts(sampled_docs), sample_suffixes, "key binary")
    sorted_sample = save(sample, "suffix-sample").orderBy("key")
    numbered = sorted_sample.withColumn("number", F.monotonically_increasing_id())
    boundaries = (
        numbered.where(F.col("number") % _SAMPLES_PER_BUCKET == 0)
        .select("key")
        .toArrow()
    )
    return np.sort(np.array(boundaries["key"].to_pylist(), f"S{suffixes.length + 8}"))[
        1:
    ]


class _SuffixArray:
    """The three executor-side stages and the two shuffles between them."""

    def __init__(self, suffixes: _Suffixes, splitters: np.ndarray) -> None:
        self.suffixes = suffixes
        self.splitters = splitters
        self.ranges = BucketShuffle(suffixes.record, len(splitters) + 1)
        # Spans to remove. A ``pending`` span first needs its ``window`` compared across buckets.
        span_fields = [
            ("bucket", "u4"),
            ("doc_id", "i8"),
            ("start", "i4"),
            ("size", "i4"),
        ]
        candidate_dtype = np.dtype(
            [*span_fields, ("pending", "?"), ("window", "u1", (suffixes.length,))]
        )
        self.verdicts = BucketShuffle(candidate_dtype, len(splitters) + 1)

    def deal_suffixes(self, batches: Batches) -> Iterator[np.ndarray]:
        for block, texts in iter_text_blocks(batches):
            for records, _ in self.suffixes.of(block, texts):
                records["bucket"] = np.searchsorted(
                    self.splitters, _build_sort_keys(records)
                )
                yield records

    def sort_bucket(self, batches: Batches) -> Iterator[np.ndarray]:
        records, length = self.ranges.receive(batches), self.suffixes.length
        if not len(records):
            return
        records = records.take(multikey_quicksort(records["after"]))
        doc_id, position, before, after, lead, tail = (
            records[name].copy()
            for name in ("doc_id", "position", "before", "after", "lead", "tail")
        )
        at_boundary = self._at_boundary(int(records["bucket"][0]), after)

        min_lookback = np.full(len(records), length)
        max_lookback = np.full(len(records), -1)
        for lookback, members, bounds in group_equal_windows(before, after, lead, tail):
            window_ids = parent_indices(np.diff(bounds))
            member_doc_ids = doc_id[members]
            is_earliest = (
                member_doc_ids
                == np.minimum.reduceat(member_doc_ids, bounds[:-1])[window_ids]
            )
            duplicates = members[~is_earliest]
            min_lookback[duplicates], max_lookback[duplicates] = (
                np.minimum(min_lookback[duplicates], lookback),
                lookback,
            )

            pending_idx = np.flatnonzero(is_earliest & at_boundary[members])
            start = position[members[pending_idx]] - lookback
            spans = Spans(window_ids[pending_idx], start, start + length).merged()
            rows = members[
                pending_idx[np.searchsorted(window_ids[pending_idx], spans.text)]
            ]
            windows = np.hstack(
                [before[rows, :lookback][:, ::-1], after[rows, : length - lookback]]
            )
            yield self._pending(spans._replace(text=doc_id[rows]), windows)

        # An anchor's windows all overlap, so its duplicate windows form a single span.
        remove_idx = np.flatnonzero(max_lookback >= 0)
        start = position - max_lookback
        stop = position - min_lookback + length
        yield self._removed(
            Spans(doc_id[remove_idx], start[remove_idx], stop[remove_idx]).merged()
        )

    def compare_across(self, batches: Batches) -> Iterator[Sequence]:
        candidates = self.verdicts.receive(batches)
        pending = candidates[candidates["pending"]]
        pending = pending[np.argsort(pending["doc_id"])]
        _, first_idx, window_ids = np.unique(
            as_byte_strings(pending["window"]), return_index=True, return_inverse=True
        )
        duplicates = pending[
            pending["doc_id"] > pending["doc_id"][first_idx][window_ids]
        ]
        to_remove = np.concatenate(
            [candidates.compress(~candidates["pending"]), duplicates]
        )
        start = to_remove["start"]
        yield Spans(to_remove["doc_id"], start, start + to_remove["size"]).merged()

    def _at_boundary(self, bucket: int, after: np.ndarray) -> np.ndarray:
        """Return a mask of the suffixes that share a seed with either boundary of the bucket."""
        seeds = as_byte_strings(after[:, : self.suffixes.seed])
        return np.isin(
            seeds, self.splitters[max(0, bucket - 1) : bucket + 1].astype(seeds.dtype)
        )

    def _removed(self, spans: Spans) -> np.ndarray:
        bucket = self.verdicts.bucket_of(spans.text)
        size = spans.stop - spans.start
        return self.verdicts.records(
            bucket=bucket, doc_id=spans.text, start=spans.start, size=size
        )

    def _pending(self, spans: Spans, windows: np.ndarray) -> np.ndarray:
        window_texts = Texts(
            windows.tobytes(), np.arange(len(windows) + 1) * windows.shape[1]
        )
        candidates = self._removed(spans)
        candidates["bucket"] = self.verdicts.bucket_of(window_texts.hashes())
        candidates["pending"], candidates["window"] = True, windows
        return candidates


def _cut_spans(batches: Batches) -> Iterator[Sequence]:
    for block, texts in iter_text_blocks(batches):
        spans = Spans.of(block["spans"]).merged()
        n_texts = len(texts)
        cleaned = spans.cut_from(texts).to_arrow()
        yield block["doc_id"], texts.sizes, spans.covered(n_texts), spans.to_arrow(
            n_texts
        ), cleaned
