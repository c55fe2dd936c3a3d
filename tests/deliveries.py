"""Replay a captured table as a stream of micro-batches."""

import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import CAPTURE_SCHEMAS
from tickloom.sources.captures import stream_files


class FileStreamSource:
    """A file source that emits a table's rows in random order, one file per micro-batch."""

    def __init__(self, data_dir: str, name: str, parent: Path, pieces: int = 3) -> None:
        self.name = name
        self.folder = parent / f"{name}-inbox"
        self.folder.mkdir()
        self.rows = pq.read_table(f"{data_dir}/{name}.parquet")
        permutation = random.Random(name).sample(range(len(self.rows)), len(self.rows))
        self.waiting = [
            self.rows.take(indices) for indices in np.array_split(permutation, pieces)
        ]

    def deliver(self, batch: pa.Table | None = None) -> pa.Table:
        batch = self.waiting.pop(0) if batch is None else batch
        staging_path = self.folder / "_draft"
        # Spark orders files by modification time, which has limited file system resolution.
        time.sleep(0.02)
        pq.write_table(batch, staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")
        return batch

    def deliver_all(self) -> None:
        while self.waiting:
            self.deliver()

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, str(self.folder), CAPTURE_SCHEMAS[self.name], files_per_batch=1
        )
