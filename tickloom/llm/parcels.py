"""Shuffle many small records by batching them into a few Spark rows.

Shuffling a Spark row costs tens of bytes and about a microsecond. That overhead dominates when
there is a record for every few bytes of text, so records with the same target partition are packed
into one compressed payload.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickloom.llm.arrays import group_by_key, mix64
from tickloom.llm.corpus import Batches, map_batches
from tickloom.runtime import int_setting

MAX_FAN_OUT = "spark.tickloom.text.maxFanOut"

_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class BucketShuffle:
    """A shuffle that partitions NumPy records by their ``bucket`` field."""

    record: np.dtype
    buckets: int

    def records(self, **fields: np.ndarray | int) -> np.ndarray:
        """Build a structured array from the given fields. Omitted fields are zero."""
        records = np.zeros(len(fields["bucket"]), self.record)
        for name, values in fields.items():
            records[name] = values
        return records

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) >> 32) * self.buckets >> 32

    def send(
        self, df: DataFrame, producer: Callable[[Batches], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Apply ``producer`` to ``df`` and shuffle its records into one partition per bucket.

        With very many buckets, each payload would hold a single record. In that case the shuffle
        runs in multiple stages, each routing on the next digits of the bucket id.
        """
        fan_out = int_setting(df.sparkSession, MAX_FAN_OUT, 4096)
        stride = 1
        while stride * fan_out < self.buckets:
            stride *= fan_out
        while stride:
            df = self._hop(df, producer, stride)
            producer, stride = self._unpack, stride // fan_out
        return df

    def receive(self, batches: Batches) -> np.ndarray:
        """Deserialize all records in one partition of the DataFrame returned by ``send``."""
        return np.concatenate([np.zeros(0, self.record), *self._unpack(batches)])

    def _hop(self, df: DataFrame, producer: Callable, stride: int) -> DataFrame:
        def pack(batches: Batches):
            partition_id = TaskContext.get().partitionId()
            for records in coalesce_arrays(producer(batches)):
                order, bounds = group_by_key(records["bucket"] // stride)
                groups = np.split(records.take(order), bounds[1:-1])
                payloads = [self._pack(group) for group in groups]
                # Any partition in the range is valid. Choose deterministically so that a retried
                # task picks the same one.
                range_starts = records["bucket"][order[bounds[:-1]]] // stride * stride
                targets = range_starts + partition_id % np.minimum(
                    stride, self.buckets - range_starts
                )
                yield targets.astype(np.int32), np.diff(bounds), payloads

        pack.__name__ = producer.__name__
        packed_df = map_batches(df, pack, "task int, records long, parcel binary")
        return packed_df.repartitionById(self.buckets, "task")

    def _pack(self, records: np.ndarray) -> bytes:
        buffer = b"".join(field.tobytes() for field in self._field_bytes(records))
        return pa.compress(buffer, "zstd", asbytes=True)

    def _unpack(self, batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            for count, payload in zip(batch["records"].to_pylist(), batch["parcel"]):
                records = np.empty(count, self.record)
                buffer = pa.decompress(payload.as_buffer(), records.nbytes, "zstd")
                remaining = np.frombuffer(buffer, np.uint8)
                for field in self._field_bytes(records):
                    field[:] = remaining[: field.size].reshape(field.shape)
                    remaining = remaining[field.size :]
                yield records

    def _field_bytes(self, records: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a byte view of each field. Scalar fields are transposed to compress better."""
        record_bytes = records.view(np.uint8).reshape(
            len(records), self.record.itemsize
        )
        for dtype, offset in self.record.fields.values():
            field = record_bytes[:, offset : offset + dtype.itemsize]
            yield field if dtype.shape else field.T


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into non-empty batches of about ``_BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            batch = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffered_bytes:
        yield np.concatenate(buffer)
