"""Stream input to jobs in ordered, size-limited micro-batches, regardless of its file layout."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import floor_div
from tickloom.operators.series import Series, row_number
from tickloom.runtime import session_settings
from tickloom.schemas import TOPIC_RECORDS_SCHEMA
from tickloom.settings import TopicSettings
from tickloom.sources.captures import stream_files
from tickloom.sources.files import escape_glob, publish_parquet, write_text_once
from tickloom.sources.topic import stream_topic, subscription_settings
from tickloom.streaming.job import StreamJob

_APPEND_ORDER = ("append_ts", "partition_id", "record_offset")
_OFFSET_ORDER = ("record_offset", "partition_id")
_MAX_ROWS_PER_FILE = 1_000_000


class TopicStager(StreamJob):
    """Stages a folder topic as ordered, size-limited files, so a file count can cap batch size."""

    def __init__(self, spark: SparkSession, folder: str, topic: TopicSettings) -> None:
        super().__init__(spark, folder)
        self.topic = topic
        self._records = f"{folder}/records"
        # This also creates the folder, which must exist before a stream starts reading it.
        write_text_once(spark, f"{self._records}/_source", topic.folder)

    def write(self, batch: DataFrame, token: str) -> None:
        order = _OFFSET_ORDER if self.topic.ordered_by_offset else _APPEND_ORDER
        _publish_in_order(
            batch, order, self.topic.records_per_file, self._records, token
        )

    def staged(self) -> DataFrame:
        files_per_batch = (
            self.topic.max_records_per_batch // self.topic.records_per_file
        )
        return stream_files(
            self.spark,
            escape_glob(self._records),
            TOPIC_RECORDS_SCHEMA,
            files_per_batch,
            in_order=True,
        )


def consume_topic(
    topic: TopicSettings,
    jobs: Sequence[StreamJob],
    folder: str,
    live: bool,
    transform: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> Iterator[StreamingQuery]:
    """Start each job on the topic's records and yield its query, for use with ``await_queries``.

    No batch exceeds ``max_records_per_batch``. A folder topic with that limit set is staged in
    ``folder``, using the first job's trigger interval.
    """
    spark = jobs[0].spark
    if topic.folder and topic.max_records_per_batch:
        stager = TopicStager(spark, folder, topic)
        stager.every = jobs[0].every
        unthrottled_stream = stream_topic(
            spark, replace(topic, max_records_per_batch=0)
        )
        if live:
            yield stager.start(unthrottled_stream)
        else:
            stager.catch_up(unthrottled_stream)
        records = stager.staged()
    else:
        records = stream_topic(spark, topic)
    for job in jobs:
        with session_settings(spark, subscription_settings(topic)):
            query = job.start(transform(records), live=live)
        yield query


def replay_in_order(
    df: DataFrame, order: Sequence[str], folder: str, min_batches: int
) -> DataFrame:
    """Replay a static DataFrame as a stream sorted by ``order``, staged in a new ``folder``.

    The stream has about ``min_batches`` equal batches, or more if those would exceed a million rows
    per core.
    """
    spark = df.sparkSession
    rows_per_batch = max(1, -(-df.count() // min_batches))
    rows_per_file = min(rows_per_batch, _MAX_ROWS_PER_FILE)
    _publish_in_order(df, order, rows_per_file, folder, "replay")
    files_per_batch = min(
        rows_per_batch // rows_per_file, spark.sparkContext.defaultParallelism
    )
    return stream_files(
        spark, escape_glob(folder), df.schema.toDDL(), files_per_batch, in_order=True
    )


def _publish_in_order(
    df: DataFrame, order: Sequence[str], rows_per_file: int, folder: str, name: str
) -> None:
    numbered = Series.of(df, [], order).scan(file_no=row_number()).rows
    with_file_no = numbered.withColumn(
        "file_no", floor_div(F.col("file_no") - 1, rows_per_file)
    )
    publish_parquet(with_file_no, folder, name, "file_no")
