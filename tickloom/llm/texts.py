"""Text batches stored in one contiguous byte buffer for vectorised processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    sliding_uint64,
    ranges,
    segment_sums,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Intermediate arrays are many times larger than the text; at this size they still fit in CPU cache.
BLOCK_BYTES = 1 << 19


def block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``limit``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    return block_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


@dataclass(frozen=True)
class Texts:
    """Byte strings stored as a concatenated buffer and an array of offsets."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Texts:
        """Build from an Arrow string or binary array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if not len(strings):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets_buffer, data = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @classmethod
    def join(cls, strings: list[bytes]) -> Texts:
        return cls(
            b"".join(strings),
            sizes_to_offsets(np.fromiter(map(len, strings), np.int64)),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.between(self.bounds[:-1], self.bounds[1:]))

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def between(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        raw = self.raw
        return [raw[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def is_in(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        table = bytes(byte in byte_set for byte in range(256))
        return np.frombuffer(self.raw.translate(table), bool)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string."""
        sizes = self.sizes
        stripe_counts = (sizes + 7) >> 3
        offsets = ranges(0, stripe_counts) << 3
        values = sliding_uint64(self.data)[
            np.repeat(self.bounds[:-1], stripe_counts) + offsets
        ]
        remaining = (np.repeat(sizes, stripe_counts) - offsets).view(np.uint64)
        values <<= 64 - 8 * np.minimum(remaining, 8)
        return segment_sums(
            mix64(values + remaining * GOLDEN_RATIO_64), sizes_to_offsets(stripe_counts)
        )

    def word_edges(self, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of each maximal run of non-separator bytes."""
        in_word = ~self.is_in(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        return (
            np.flatnonzero(in_word > continues_word[:-1]),
            np.flatnonzero(in_word > continues_word[1:]) + 1,
        )

    def words(self, separators: bytes = WHITESPACE) -> Words:
        starts, stops = self.word_edges(separators)
        offsets = sizes_to_offsets(stops - starts + 1)
        buffer = np.full(offsets[-1], ord(" "), np.uint8)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        buffer[in_word] = np.frombuffer(self.raw.translate(None, separators), np.uint8)
        return Words(
            Texts(buffer.tobytes(), offsets), np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words."""

    spaced: Texts
    """Each word with one trailing space, so consecutive words form a contiguous byte range."""
    bounds: np.ndarray
    """The index of each text's first word."""

    @classmethod
    def of_phrases(cls, phrases: pa.Array) -> Words:
        """Split non-empty phrases, which must have one space between words and no other spaces."""
        texts = Texts.of(
            pc.binary_join_element_wise(phrases.cast(pa.binary()), b"", b" ")
        )
        offsets = np.append(0, np.flatnonzero(texts.data == ord(" ")) + 1)
        return cls(Texts(texts.raw, offsets), np.searchsorted(offsets, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return each range of words joined by single spaces. Ranges must be non-empty."""
        return self.spaced.between(
            self.spaced.bounds[starts], self.spaced.bounds[stops] - 1
        )
