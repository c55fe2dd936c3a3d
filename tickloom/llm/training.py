"""Utilities for fitting small linear models in NumPy on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import sizes_to_offsets, group_by_key, segment_sums
from tickloom.llm.corpus import uniform_hash_of_id, select_id_and_text, save
from tickloom.llm.texts import Texts, block_slices, text_slices

_MAX_LABELS = 100
_ENTRIES_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class Sample:
    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray
    """The fraction of all labelled documents that each sampled document represents."""

    def blocks(self) -> Iterator[Texts]:
        return (Texts.of(self.texts[rows]) for rows in text_slices(self.texts))


def draw_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a stratified sample of at most ``max_rows`` whole texts and ``max_bytes`` total bytes.

    Both limits are split evenly across labels. Documents are selected by a hash of their id, so the
    sample is independent of partitioning. Null labels are ignored, and a document with several
    labels takes the maximum.
    """
    docs = select_id_and_text(docs)
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("long")).alias("label")
    )
    doc_sizes = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    )
    labelled = save(doc_sizes.join(doc_labels.dropna(), "doc_id"), "labelled")
    label_counts = dict(
        labelled.groupBy("label").count().orderBy("label").take(_MAX_LABELS + 1)
    )
    if len(label_counts) > _MAX_LABELS:
        raise ValueError(f"{label_col} has over {_MAX_LABELS} different values")

    sampled = {"doc_id": [], "label": [], "weight": []}
    for label, total in label_counts.items():
        limits = max_rows // len(label_counts), max_bytes // len(label_counts)
        doc_ids = _sample_doc_ids(
            labelled.where(F.col("label") == label), total, *limits
        )
        sampled["doc_id"] += doc_ids
        sampled["label"] += [label for _ in doc_ids]
        sampled["weight"] += [total / len(doc_ids) for _ in doc_ids]

    schema = pa.schema(
        {"doc_id": pa.int64(), "label": pa.int64(), "weight": pa.float64()}
    )
    sampled_df = docs.sparkSession.createDataFrame(pa.table(sampled, schema))
    rows = docs.join(F.broadcast(sampled_df), "doc_id").toArrow().sort_by("doc_id")
    weights = rows["weight"].to_numpy()
    return Sample(
        rows["text"].combine_chunks(), rows["label"].to_numpy(), weights / weights.sum()
    )


def _sample_doc_ids(
    doc_sizes: DataFrame, total: int, max_rows: int, max_bytes: int
) -> list[int]:
    """Return the first ids in hash order that fit both limits, prefiltering to likely candidates."""
    candidates = doc_sizes.where(
        (uniform_hash_of_id() < 4 * max_rows / total) & (F.col("size") <= max_bytes)
    )
    rows = candidates.orderBy(uniform_hash_of_id(), "doc_id").take(max_rows)
    cutoff = np.searchsorted(np.cumsum([row.size for row in rows]), max_bytes, "right")
    return [row.doc_id for row in rows[:cutoff]]


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_counts(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        order, offsets = group_by_key(
            rows * (int(columns.max(initial=0)) + 1) + columns
        )
        first_indices = order[offsets[:-1]]
        sizes = np.bincount(rows[first_indices], minlength=n_rows)
        counts = np.diff(offsets).astype(np.float32)
        return cls(
            columns[first_indices].astype(np.int32), counts, sizes_to_offsets(sizes)
        )

    @classmethod
    def stack(cls, parts: Iterable[SparseRows]) -> SparseRows:
        empty = np.zeros((3, 0), np.int8)
        fields = zip(
            empty, *((part.columns, part.values, part.sizes) for part in parts)
        )
        columns, values, sizes = map(np.concatenate, fields)
        return cls(columns, values, sizes_to_offsets(sizes))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self.bounds) - 1, np.float32)
        for rows, entries, offsets in self._blocks():
            result[rows] = segment_sums(
                vector.take(self.columns[entries]) * self.values[entries], offsets
            )
        return result

    def transposed_dot(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        result = np.zeros(n_columns, np.float32)
        vector = vector.astype(np.float32)
        for rows, entries, offsets in self._blocks():
            terms = np.repeat(vector[rows], np.diff(offsets)) * self.values[entries]
            np.add.at(result, self.columns[entries], terms)
        return result

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Select the columns in ``column_mask`` and reindex them from zero."""
        index_map = np.cumsum(column_mask, dtype=np.int32) - 1

        def filter_block(entries: slice, offsets: np.ndarray) -> SparseRows:
            entry_mask = column_mask[self.columns[entries]]
            columns = index_map[self.columns[entries][entry_mask]]
            return SparseRows(
                columns,
                self.values[entries][entry_mask],
                sizes_to_offsets(entry_mask)[offsets],
            )

        return SparseRows.stack(
            filter_block(entries, offsets) for _, entries, offsets in self._blocks()
        )

    def _blocks(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        for rows in block_slices(self.sizes, _ENTRIES_PER_CHUNK):
            offsets = self.bounds[rows.start : rows.stop + 1]
            yield rows, slice(offsets[0], offsets[-1]), offsets - offsets[0]


class Adam:
    """An Adam optimiser that updates one array in place (Kingma and Ba, 2015).

    ``floor`` is Adam's epsilon. Parameters whose gradients stay far below it barely change, so
    weak signals are not amplified.
    """

    def __init__(self, values: np.ndarray, rate: float, floor: float = 1e-8) -> None:
        self.values = values
        self._rate = rate
        self._floor = floor
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.05 * (gradient * gradient - self._square)
        denominator = np.sqrt(self._square / (1 - 0.95**self._steps)) + self._floor
        self.values -= self._rate / (1 - 0.8**self._steps) * self._mean / denominator


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
