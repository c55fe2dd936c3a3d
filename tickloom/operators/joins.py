"""Joins against lookup tables that are usually, but not always, small enough to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.runtime import (
    int_setting,
    materialize,
    materialize_and_measure,
    shuffle_partitions,
)

MAX_BROADCAST_BYTES = "spark.tickloom.lookup.maxBroadcastBytes"

_SAMPLES_PER_TASK = 100


def max_broadcast_bytes(spark: SparkSession) -> int:
    return int_setting(spark, MAX_BROADCAST_BYTES, 64 << 20)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` (inner, left, semi or anti) to a lookup table with few rows per key.

    The lookup is materialized once and its size measured. If it is within the byte limit, it is
    broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled, with the hot keys of
    ``df`` salted.
    """
    lookup, size_bytes = materialize_and_measure(
        lookup, F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    if size_bytes <= max_broadcast_bytes(df.sparkSession):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, giving each hot key of ``df`` one salt per task's worth of rows."""
    on = list(on)
    sample_size = _SAMPLES_PER_TASK * shuffle_partitions(df.sparkSession)
    # Safe to broadcast: each hot key fills a task, so there are at most as many as shuffle partitions.
    hot_keys = F.broadcast(
        materialize(
            df.sample(min(1.0, sample_size / max(1, df.count())), seed=0)
            .groupBy(*on)
            .agg(F.ceil(F.count("*") / _SAMPLES_PER_TASK).alias("_salts"))
            .where(F.col("_salts") > 1)
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salts must be deterministic across task retries. Hashing id and timestamp columns is enough
    # to distinguish rows, and lets Spark prune string columns that are otherwise unused.
    hash_columns = [
        name for name, dtype in df.dtypes if dtype in ("int", "bigint", "timestamp")
    ]
    salted_df = df.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*(hash_columns or df.columns)), num_salts)
    )
    replicated_lookup = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
