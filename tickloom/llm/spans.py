"""Text spans flagged by an operator, as byte or word offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_list_array, sizes_to_offsets
from tickloom.llm.texts import Texts

SPANS_TYPE = "array<struct<start: long, stop: long>>"


class Spans(NamedTuple):
    """Half-open ranges relative to the start of a text. ``text`` holds its row index or id."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    @classmethod
    def of(cls, span_lists: pa.Array) -> Spans:
        """Build spans from a ``SPANS_TYPE`` column, indexed by row. Null rows have no spans."""
        counts = pc.list_value_length(span_lists).fill_null(0).to_numpy()
        endpoints = (field.to_numpy() for field in span_lists.flatten().flatten())
        return cls(np.repeat(np.arange(len(span_lists)), counts), *endpoints)

    def merged(self) -> Spans:
        """Merge overlapping and adjacent spans, and sort them by text and start."""
        text_ids, text_idx = np.unique(self.text, return_inverse=True)
        stride = int(self.stop.max(initial=0)) + 1
        starts = np.sort(text_idx * stride + self.start)
        stops = np.sort(text_idx * stride + self.stop)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > stops[:-1]
        text_idx, starts = np.divmod(starts[is_gap[:-1]], stride)
        return Spans(text_ids[text_idx], starts, stops[is_gap[1:]] % stride)

    def covered(self, n_texts: int) -> np.ndarray:
        """Return the total span length for each text. The spans must already be merged."""
        return np.bincount(self.text, self.stop - self.start, n_texts).astype(np.int64)

    def to_arrow(self, n_texts: int) -> pa.Array:
        """Convert to a ``SPANS_TYPE`` column. The spans must already be merged."""
        structs = pa.StructArray.from_arrays([self.start, self.stop], ["start", "stop"])
        return to_list_array(
            structs, np.searchsorted(self.text, np.arange(n_texts + 1))
        )

    def cut_from(self, texts: Texts) -> Texts:
        """Return ``texts`` with these byte spans removed. The spans must already be merged."""
        text_offsets = texts.bounds[self.text]
        starts = np.append(0, text_offsets + self.stop)
        stops = np.append(text_offsets + self.start, len(texts.raw))
        remaining_bytes = b"".join(texts.between(starts, stops))
        return Texts(
            remaining_bytes, sizes_to_offsets(texts.sizes - self.covered(len(texts)))
        )


def with_spans(docs: DataFrame, span_rows: DataFrame) -> DataFrame:
    """Add a ``spans`` column to ``docs`` from rows of ``doc_id``, ``start`` and ``stop``."""
    spans = F.collect_list(F.struct("start", "stop")).alias("spans")
    return docs.join(span_rows.groupBy("doc_id").agg(spans), "doc_id", "left")
