"""Helpers to list and write files on any Hadoop-compatible filesystem. None delete files."""

import re
import time
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime import session_settings, shuffle_partitions

PARQUET_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, so time filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the base names in ``folder`` that start with ``prefix``, fetched in a single call."""
    fs, glob = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{prefix}*")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(glob))
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(re.findall(rf"/({re.escape(prefix)}[^/,}}]*)[,}}]", listing))


def find_folders_containing(
    spark: SparkSession, folder: str, name: str, depth: int
) -> list[str]:
    """Find directories containing the file ``name``, up to ``depth`` levels below ``folder``."""
    globs = (
        _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{'*/' * n}{name}")
        for n in range(depth + 1)
    )
    statuses = (status for fs, glob in globs for status in fs.globStatus(glob) or ())
    return [status.getPath().getParent().toString() for status in statuses]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) or not fs.getFileStatus(hadoop_path).getLen():
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_once(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text file if it is missing or empty, and return the file's contents."""
    if existing_text := read_text(spark, path):
        return existing_text
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    return text


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet directory with a ``_SUCCESS`` marker. Fail if the path exists."""
    with session_settings(df.sparkSession, PARQUET_SETTINGS):
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(path, partitionBy=list(partition_by))


def save_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet directory and return a DataFrame that reads from it."""
    write_parquet(df, path, partition_by)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .select(*df.columns)
    )


def publish_parquet(
    df: DataFrame, folder: str, name: str, file_no_col: str | None = None
) -> None:
    """Publish ``folder/name`` atomically and idempotently for a stream watching ``folder``.

    With ``file_no_col``, write one file per value of that column, to be streamed in that order.
    Like streaming checkpoints, this requires a filesystem with atomic renames.
    """
    spark = df.sparkSession
    fs, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if fs.exists(target_path):
        return
    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    if file_no_col is None:
        write_parquet(df, staging_dir)
    else:
        write_parquet(
            df.repartition(shuffle_partitions(spark), file_no_col),
            staging_dir,
            [file_no_col],
        )
        _set_ordered_mtimes(spark, staging_dir, file_no_col)
    if not fs.rename(_resolve_hadoop_path(spark, staging_dir)[1], target_path):
        raise OSError(f"could not publish {folder}/{name}")


def _set_ordered_mtimes(spark: SparkSession, folder: str, file_no_col: str) -> None:
    """Order mtimes by file number, since streams read oldest first and tasks finish in any order."""
    fs, glob = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{file_no_col}=*/part-*"
    )
    paths = [status.getPath() for status in fs.globStatus(glob)]
    for path in sorted(
        paths, key=lambda path: int(path.getParent().getName().split("=")[1])
    ):
        fs.setTimes(path, time.time_ns() // 1_000_000, -1)
        time.sleep(0.001)
