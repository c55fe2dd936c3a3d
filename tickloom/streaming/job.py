"""Shared streaming job infrastructure: sinks, checkpoints, triggers and query lifecycle."""

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.runtime import int_setting, session_settings
from tickloom.sources.files import write_text_once
from tickloom.sources.table import Table, TableSpec

STATE_PARTITIONS = "spark.tickloom.stream.statePartitions"

_POLL_SECONDS = 0.05


class IdempotentSink(Protocol):
    def create(self) -> object:
        """Initialize the sink, preserving any existing data."""

    def has(self, token: str) -> bool:
        """Return whether the batch identified by ``token`` has been written."""

    def add(self, df: DataFrame, token: str) -> None:
        """Write a batch idempotently."""


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in one folder.

    Restarting a job on the same folder resumes from the checkpoint. Spark replays the in-flight
    batch, and each table skips batches it has already committed. A job that reads its own tables
    must therefore write its output first and its state last.
    """

    every = "10 seconds"
    """The trigger interval when live."""
    aggregate_mode: str | None = None
    """The output mode, for a job whose ``prepare`` aggregates in Spark's state store."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.sinks: list[IdempotentSink] = []

    def table(self, name: str, spec: TableSpec) -> Table:
        """Declare a table in the job's folder; it is created when the job starts."""
        table = Table(self.spark, f"{self.folder}/{name}", spec)
        self.sinks.append(table)
        return table

    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to its sources."""
        (source,) = sources
        return source

    @abstractmethod
    def write(self, batch: DataFrame, token: str) -> None:
        """Write one micro-batch of the prepared stream; a replay has the same idempotency token."""

    def start(self, *sources: DataFrame, live: bool = True) -> StreamingQuery:
        """Start the query on the job's trigger interval, or as ``availableNow`` if not ``live``."""
        stream = self.prepare(*sources)
        for sink in self.sinks:
            sink.create()
        checkpoint_dir = f"{self.folder}/_progress"
        # Batch ids restart at 0 with a new checkpoint. The run id distinguishes them from replays.
        run_id = write_text_once(
            self.spark, f"{checkpoint_dir}/run", uuid.uuid4().hex[:8]
        )
        trigger = {"processingTime": self.every} if live else {"availableNow": True}
        writer = (
            stream.writeStream.queryName(self.folder)
            .foreachBatch(
                lambda batch, batch_id: self.write(
                    batch, f"batch{batch_id:09d}_{run_id}"
                )
            )
            .outputMode(self.aggregate_mode or "append")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
        )
        with session_settings(self.spark, self.state_settings()):
            return writer.start()

    def catch_up(self, *sources: DataFrame) -> None:
        """Process all currently available input, then stop."""
        await_queries([self.start(*sources, live=False)], live=False)

    def state_partitions(self, cores: int) -> int:
        """Return the default state partition count. Pre-aggregated per-symbol state needs few."""
        return min(64, max(2, cores // 8))

    def state_settings(self) -> dict[str, str]:
        """Return the state store settings, which Spark pins when the job first starts."""
        if not self.aggregate_mode:
            return {}
        default = self.state_partitions(self.spark.sparkContext.defaultParallelism)
        partitions = int_setting(self.spark, STATE_PARTITIONS, default)
        return {"spark.sql.shuffle.partitions": str(partitions)}


def write_aggregates(sink: IdempotentSink, df: DataFrame, token: str) -> None:
    """Write the output of a streaming aggregation.

    Spark commits state only when the batch is evaluated, so a replayed batch that the sink already
    has is still evaluated with a no-op write.
    """
    if sink.has(token):
        df.write.save(format="noop", mode="append")
    else:
        sink.add(df, token)


@contextmanager
def all_started(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the queries, which may start lazily. Stop them all on exit or if one fails to start."""
    started = []
    try:
        started.extend(queries)
        yield started
    finally:
        for query in started:
            query.stop()


def await_queries(
    queries: Iterable[StreamingQuery],
    live: bool = True,
    callback: Callable[[], None] | None = None,
    interval_seconds: float = 5,
) -> None:
    """Wait for a group of queries to terminate, and raise the first error.

    If ``live``, all queries stop as soon as one terminates. Otherwise each runs to completion
    unless one fails. While they run, ``callback`` is called immediately and then every
    ``interval_seconds``.
    """
    with all_started(queries) as started:
        running, next_callback_at = started, time.monotonic()
        while running and (not live or len(running) == len(started)):
            if callback and time.monotonic() >= next_callback_at:
                next_callback_at = time.monotonic() + interval_seconds
                callback()
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
