"""Read and write the Kafka- or file-backed trade topic. Reads use ``TOPIC_RECORDS_SCHEMA``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.runtime import session_settings
from tickloom.schemas import TOPIC_RECORDS_SCHEMA
from tickloom.settings import TopicSettings
from tickloom.sources.captures import stream_files
from tickloom.sources.files import publish_parquet

OFFSET_FETCHING = "spark.sql.streaming.kafka.useDeprecatedOffsetFetching"


def stream_topic(spark: SparkSession, topic: TopicSettings) -> DataFrame:
    """Subscribe to the topic, applying its per-batch record limit.

    File-backed topics are read in whole files, each counted as ``records_per_file`` records. Jobs
    run through ``streaming.intake.consume_topic``, which ensures that no file exceeds that size.
    """
    max_records = topic.max_records_per_batch
    if topic.folder:
        files_per_batch = (
            max(1, max_records // topic.records_per_file) if max_records else None
        )
        return stream_files(spark, topic.folder, TOPIC_RECORDS_SCHEMA, files_per_batch)
    options = {
        "kafka.bootstrap.servers": topic.servers,
        "subscribe": topic.name,
        "startingOffsets": topic.starting_offsets,
        "minPartitions": topic.min_partitions,
    }
    if max_records:
        options["maxOffsetsPerTrigger"] = max_records
    return spark.readStream.load(format=topic.format, **options).select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("append_ts"),
        "value",
    )


def subscription_settings(topic: TopicSettings) -> dict[str, str]:
    """Return settings that a query reads from the session at startup, not from source options."""
    return {OFFSET_FETCHING: str(topic.deprecated_offset_fetching).lower()}


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records published to a file-backed topic so far."""
    return spark.read.schema(TOPIC_RECORDS_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )


def publish(records: DataFrame, topic: TopicSettings, token: str) -> None:
    """Publish a batch. Delivery is exactly-once per token for files, at-least-once for Kafka."""
    if topic.folder:
        records_per_file = topic.records_per_file if topic.max_records_per_batch else 0
        write_settings = {"spark.sql.files.maxRecordsPerFile": str(records_per_file)}
        with session_settings(records.sparkSession, write_settings):
            publish_parquet(records, topic.folder, token)
    else:
        options = {"kafka.bootstrap.servers": topic.servers, "topic": topic.name}
        records.select("value").write.save(
            format=topic.format, mode="append", **options
        )
