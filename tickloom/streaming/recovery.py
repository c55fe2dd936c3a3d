"""Fault injection for testing that streaming jobs recover from crashes."""

from collections.abc import Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.streaming.job import StreamJob, all_started

_SIMULATED_CRASH_MESSAGE = "rehearsed crash between a batch's write and its commit"


class CrashAfterWrite(StreamJob):
    """Fails a job between writing its next batch and Spark's commit, so a restart replays it."""

    def __init__(self, job: StreamJob) -> None:
        super().__init__(job.spark, job.folder)
        self._job = job
        self.sinks = job.sinks
        self.aggregate_mode = job.aggregate_mode

    def state_settings(self) -> dict[str, str]:
        return self._job.state_settings()

    def prepare(self, *sources: DataFrame) -> DataFrame:
        return self._job.prepare(*sources)

    def write(self, batch: DataFrame, token: str) -> None:
        self._job.write(batch, token)
        raise RuntimeError(_SIMULATED_CRASH_MESSAGE)


def await_crashes(queries: Iterable[StreamingQuery]) -> None:
    """Wait until each query hits its simulated crash or finishes with no input."""
    with all_started(queries) as started:
        for query in started:
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                if _SIMULATED_CRASH_MESSAGE not in str(error):
                    raise


def simulate_crash(job: StreamJob, *sources: DataFrame) -> None:
    await_crashes([CrashAfterWrite(job).start(*sources, live=False)])
