"""Batch and streaming readers for captured feed tables at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.trades import filter_priced_trades
from tickloom.schemas import CAPTURE_SCHEMAS
from tickloom.sources.files import escape_glob

# Approximate input size per core for each micro-batch when processing a backlog.
_CATCH_UP_BYTES_PER_CORE = 512 << 20


def read_capture(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(CAPTURE_SCHEMAS[name]).parquet(
        f"{escape_glob(folder)}/{name}.parquet"
    )


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log of all writes to the trades table."""
    return read_capture(spark, folder, "trade_log")


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Read the trade log records whose price and volume are finite and positive."""
    return filter_priced_trades(read_log(spark, folder))


def capture_glob(folder: str, name: str) -> str:
    """Return the capture path as a glob, so a stream can read a single file or a directory."""
    return f"{escape_glob(folder)}/{{{name}}}.parquet"


def stream_capture(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return stream_files(spark, capture_glob(folder, name), CAPTURE_SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Stream Parquet files, oldest first. By default, batch size scales with the cluster.

    Spark stops tracking, and then skips, files more than ``maxFileAge`` older than the latest one
    read. Set ``in_order`` to allow this only if files arrive in modification time order.
    """
    max_age = "1h" if in_order else "36500d"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=max_age
    )
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = _CATCH_UP_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
